"""Build visit facts, traffic summaries and dashboard metrics from raw click logs."""

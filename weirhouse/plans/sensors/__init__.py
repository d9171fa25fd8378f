"""Water-level sensor jobs: running aggregates, windows, alerts, joins and late data."""

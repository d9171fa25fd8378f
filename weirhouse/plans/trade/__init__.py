"""Dimension, fact and summary tables built from change data capture (CDC) feeds."""

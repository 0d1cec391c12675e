"""Data quality checks, metrics and monitoring for the bank tables."""

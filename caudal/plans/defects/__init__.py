"""Inject known defects into tables to provide ground truth for data quality checks."""

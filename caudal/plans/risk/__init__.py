"""Source tables for the credit-risk dashboards."""

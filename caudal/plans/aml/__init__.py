"""Anti-money-laundering monitoring. Thresholds are configurable and do not represent any regulation."""

"""Credit scoring: features, models, batch scoring and score monitoring."""

"""Synthetic bank data generation at any scale. Output is deterministic for a given seed, regardless of partitioning."""

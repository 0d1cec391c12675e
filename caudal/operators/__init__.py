"""Generic DataFrame transformations with no banking-specific logic.

Each is designed for heavily skewed tables, where a single key may account for a third of all rows.
"""

"""Medallion pipeline from landing files to reporting tables: bronze (raw), silver (cleansed) and gold (aggregated)."""

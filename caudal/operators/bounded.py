"""Collect small sets of job control values to the driver, such as code lists and pending batch dates."""

from pyspark.sql import Column, DataFrame

MAX_DISTINCT_VALUES = 50_000


def collect_distinct_values(
    df: DataFrame, column: Column | str, most: int = MAX_DISTINCT_VALUES
) -> list:
    """Return the sorted distinct non-null values. Raise rather than truncate if there are more than ``most``."""
    rows = df.select(column).toDF("value").dropna().distinct().limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"expected at most {most} distinct values of {column}")
    return sorted(row[0] for row in rows)

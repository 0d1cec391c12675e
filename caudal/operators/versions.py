"""Deduplicate, rank or flag rows that share a business key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, struct

from caudal.operators.combine import lookup


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked from 1 in ``rank_col``.

    Spark plans this as a window group limit on both sides of the shuffle: each input task emits at most
    ``n`` rows per key, so a hot key is never collected into one task. By default, this optimisation applies
    for ``n`` up to 1,000.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    )
    return ranked_df.filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the row with the lowest ``order`` for each key."""
    return top_n_per_key(df, key_cols, order, 1, "_place").drop("_place")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the row with the highest ``order`` for each key, treating nulls as oldest."""
    return top_n_per_key(
        df, key_cols, [desc(name) for name in order], 1, "_place"
    ).drop("_place")


def with_duplicate_stats(
    df: DataFrame, key_cols: Sequence[str], output_col: str, order: str = "row_id"
) -> DataFrame:
    """Add a struct ``output_col`` with ``count``, ``first`` and ``last`` to rows that have a duplicate key.

    The struct is null for all other rows, including those with a null in their key. Duplicates are counted
    with a partial aggregation and only duplicate keys are joined back, because a window would sort all
    rows of a key in one task.
    """
    stats = struct(
        count("*").alias("count"),
        F.min(order).alias("first"),
        F.max(order).alias("last"),
    )
    duplicates_df = (
        df.groupBy(*key_cols)
        .agg(stats.alias(output_col))
        .filter(col(output_col)["count"] > 1)
    )
    return lookup(df, duplicates_df, key_cols)

"""Mergeable quantile sketches, stored as DataFrame rows.

A sketch counts values in buckets of geometrically increasing width (Masson, Rim and Lee, "DDSketch", 2019), so every
quantile estimate is accurate to within ``RELATIVE_ERROR``. Merging sums the counts, so results are independent of
partitioning, merge order and task retries, and sketches from earlier crawls can be stored and reused.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, greatest, lit, log, when

RELATIVE_ERROR = 0.005
MIN_VALUE = 1e-6

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def _bucket_index(value_col: str) -> Column:
    return ceil(log(greatest(value_col, lit(MIN_VALUE))) / math.log(_GAMMA))


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build one sketch per group, as rows of ``bucket`` and ``count``.

    Nulls are ignored, and values below ``MIN_VALUE`` are clamped to it. Values up to a billion need at most
    3,500 buckets.
    """
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, _bucket_index(value_col).alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches that have the same values in ``group_cols``."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total ``count`` and one estimate per entry in ``quantiles``.

    ``quantiles`` maps output column names to probabilities. A quantile is the lowest value whose cumulative fraction
    reaches that probability.
    """
    window = Window.partitionBy(*group_cols)
    cumulative_fraction = F.sum("count").over(window.orderBy("bucket")) / F.sum(
        "count"
    ).over(window)
    bucket_value = 2 * F.pow(lit(_GAMMA), "bucket") / (_GAMMA + 1)
    return (
        sketches.withColumn("reached", cumulative_fraction)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("count"),
            *[
                F.min(when(col("reached") >= q, bucket_value)).alias(name)
                for name, q in quantiles.items()
            ],
        )
    )


def approx_top_k(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Return at most ``k`` rows with the highest values, taking as many whole top buckets as fit.

    Uses a filter because a sort with a limit would send ``k`` rows from every partition to a single task.
    """
    cumulative_count = F.sum("count").over(Window.orderBy(desc("bucket")))
    top_buckets = (
        build_sketches(df, [], value_col)
        .withColumn("above", cumulative_count)
        .filter(col("above") <= k)
    )
    return df.filter(
        _bucket_index(value_col) >= top_buckets.agg(F.min("bucket")).scalar()
    )

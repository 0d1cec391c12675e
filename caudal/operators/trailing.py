"""Trailing time-window aggregates over events that scale to skewed keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from caudal.functions.values import sum_columns
from caudal.operators.combine import lookup

MICROS_PER_SLICE = 600_000_000
_TOTAL_COLUMNS = ("window_rows", "window_sum")


def with_trailing_totals(
    events_df: DataFrame, key: str, time_col: str, value_col: str, span_micros: int
) -> DataFrame:
    """Add ``window_rows`` and ``window_sum`` over the key's events in (time - span, time].

    A sliding frame would sort each key in one task and recompute every window, which is quadratic for
    a hot key. Instead, each event emits a positive delta at its timestamp and a negative one ``span_micros``
    later, turning the window into a running sum. That sum is computed in parallel within ten-minute buckets
    per key, then offset by the total of the preceding buckets. Events with a null key or timestamp are
    dropped. ``value_col`` should be an integer column so that the deltas cancel exactly.
    """
    valid_df = events_df.filter(
        col(key).isNotNull() & col(time_col).isNotNull()
    ).withColumn("_at", unix_micros(time_col))
    sign = col("_step")
    deltas_df = (
        valid_df.withColumn("_step", explode(lit([1, -1])))
        .withColumn("_at", col("_at") + when(sign < 0, span_micros).otherwise(0))
        .groupBy(key, "_at")
        .agg(
            F.sum(sign).alias("window_rows"),
            F.sum(sign * col(value_col)).alias("window_sum"),
        )
        .withColumn("_slice", floor(col("_at") / MICROS_PER_SLICE))
    )

    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        deltas_df.groupBy(key, "_slice")
        .agg(*sum_columns(*_TOTAL_COLUMNS))
        .select(
            key,
            "_slice",
            *[
                F.sum(name).over(preceding_window).alias(f"_{name}")
                for name in _TOTAL_COLUMNS
            ],
        )
    )
    running_window = (
        Window.partitionBy(key, "_slice")
        .orderBy("_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals_df = deltas_df.join(offsets_df, [key, "_slice"]).select(
        key,
        "_at",
        *[
            (F.sum(name).over(running_window) + zeroifnull(f"_{name}")).alias(name)
            for name in _TOTAL_COLUMNS
        ],
    )
    return lookup(valid_df, running_totals_df, [key, "_at"]).drop("_at")

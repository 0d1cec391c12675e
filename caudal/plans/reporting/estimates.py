"""Approximate metrics from mergeable sketches, which avoid collecting or sorting a group's transactions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from caudal import bank
from caudal.functions.dates import date_sequence
from caudal.functions.values import is_positive
from caudal.operators.combine import union_by_name
from caudal.plans.views import is_approved, with_customer_columns
from caudal.sources.schemas import CUSTOMERS, TRANSACTIONS
from caudal.sources.tables import read_table, read_tables

ALL_CHANNELS = "ALL"
# 2**14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_trailing_active_customers(
    transactions: DataFrame, first_day: date, last_day: date, days: int
) -> DataFrame:
    """Count approved rows and estimate distinct customers over the trailing ``days`` days, per day and channel.

    One HyperLogLog sketch is built per day and channel. Trailing windows and the all-channel total are unions
    of those sketches, so no transaction is read or copied more than once.
    """
    lookback_start = first_day - timedelta(days=days - 1)
    channel = col("channel")
    daily_sketches = (
        transactions.filter(is_approved() & col("customer_id").isNotNull())
        .filter(col("transaction_date").between(lookback_start, last_day))
        .groupBy(
            col("transaction_date").alias("activity_date"),
            when(channel.isin(*bank.CHANNELS), channel).alias("channel"),
        )
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS).alias("sketch"),
        )
        .withColumn(
            "channel", explode(array_compact(array(channel, lit(ALL_CHANNELS))))
        )
    )
    date_spine = (
        transactions.sparkSession.range(1, numPartitions=1)
        .select(explode(date_sequence(first_day, last_day)).alias("activity_date"))
        .withColumn("channel", explode(lit([*bank.CHANNELS, ALL_CHANNELS])))
    )
    gap_filled = (
        union_by_name([daily_sketches, date_spine])
        .groupBy("activity_date", "channel")
        .agg(F.sum("rows").alias("rows"), hll_union_agg("sketch").alias("sketch"))
    )

    window = (
        Window.partitionBy("channel")
        .orderBy(unix_date("activity_date"))
        .rangeBetween(1 - days, 0)
    )
    merged_sketch = hll_union_agg(when(col("rows") > 0, col("sketch"))).over(window)
    # A self-union makes the sketch independent of insertion order, so reruns give the same estimate.
    estimate = hll_sketch_estimate(hll_union("merged", "merged"))
    return (
        gap_filled.withColumns(
            {
                "transactions": zeroifnull(F.sum("rows").over(window)),
                "merged": merged_sketch,
            }
        )
        .filter(col("activity_date") >= first_day)
        .select(
            "activity_date",
            "channel",
            "transactions",
            estimate.alias("active_customers"),
        )
    )


def estimate_amount_quantiles(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the exact count, min and max and approximate percentiles of approved amounts per country and segment."""
    group_columns = ["country_code", "segment"]
    approved = with_customer_columns(
        transactions.filter(is_approved() & is_positive("amount")),
        customers,
        *group_columns,
    )
    percentiles = percentile_approx(
        "amount", list(PERCENTILES.values()), QUANTILE_ACCURACY
    )
    return approved.groupBy(*group_columns).agg(
        count("*").alias("transactions"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        *[percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)],
    )


def approx_active_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = bank.TRANSACTIONS_START_DATE,
    last_day: date = bank.AS_OF_DATE,
    days: int = 30,
) -> DataFrame:
    """Estimate the customers active in the trailing 30 days, for every day, per channel and overall."""
    return estimate_trailing_active_customers(
        read_table(spark, data_dir, TRANSACTIONS), first_day, last_day, days
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per country and segment, to calibrate alert thresholds."""
    return estimate_amount_quantiles(
        *read_tables(spark, data_dir, TRANSACTIONS, CUSTOMERS)
    )

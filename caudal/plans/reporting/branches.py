"""Branch-level reports. Transactions are aggregated first, so windows only process daily or monthly rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    rank,
    when,
)

from caudal import bank
from caudal.functions.dates import date_sequence, month_start
from caudal.functions.money import to_cents, from_cents
from caudal.functions.values import is_positive, fraction_where, sum_or_zero
from caudal.plans.views import (
    branch_master,
    current_transactions,
    is_approved,
    is_rejected,
)
from caudal.sources.schemas import BRANCHES, TRANSACTIONS
from caudal.sources.tables import read_tables


def rank_branches_by_month(transactions: DataFrame, branches: DataFrame) -> DataFrame:
    """Return monthly metrics for each known branch, ranked within its country by approved amount."""
    approved_cents = when(is_approved() & is_positive("amount"), to_cents("amount"))
    monthly = (
        current_transactions(transactions)
        .filter(col("transaction_date").isNotNull())
        .groupBy("branch_id", month_start("transaction_date").alias("month_start"))
        .agg(
            count("*").alias("transactions"),
            count_distinct("customer_id").alias("customers"),
            from_cents(sum_or_zero(approved_cents)).alias("approved_amount"),
            fraction_where(is_rejected()).alias("rejection_rate"),
            fraction_where(col("channel").isin(*bank.DIGITAL_CHANNELS)).alias(
                "digital_share"
            ),
        )
    )
    rank_window = Window.partitionBy("country_code", "month_start").orderBy(
        desc("approved_amount")
    )
    key_columns = monthly.columns[:2]
    measure_columns = monthly.columns[2:]
    return monthly.join(branch_master(branches, "country_code"), "branch_id").select(
        *key_columns,
        "country_code",
        *measure_columns,
        rank().over(rank_window).alias("country_rank")
    )


def compute_daily_activity(
    transactions: DataFrame, branches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per branch and day in the period, with the transaction count and days since last activity."""
    daily_counts = (
        current_transactions(transactions)
        .groupBy("branch_id", col("transaction_date").alias("activity_date"))
        .agg(count("*").alias("transactions"))
    )
    date_spine = branch_master(
        branches, explode(date_sequence(first_day, last_day)).alias("activity_date")
    )
    running_window = Window.partitionBy("branch_id").orderBy("activity_date")
    last_active_date = F.max(when(col("transactions") > 0, col("activity_date"))).over(
        running_window
    )
    return (
        date_spine.join(daily_counts, ["branch_id", "activity_date"], "left")
        .fillna({"transactions": 0})
        .withColumn("last_active_date", last_active_date)
        .withColumn("idle_days", datediff("activity_date", "last_active_date"))
    )


def branch_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly branch dashboard: volume, rejection rate, digital share and rank within the country."""
    return rank_branches_by_month(*read_tables(spark, data_dir, TRANSACTIONS, BRANCHES))


def branch_daily_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = bank.TRANSACTIONS_START_DATE,
    last_day: date = bank.AS_OF_DATE
) -> DataFrame:
    """Build a gap-filled daily series for each branch, showing how long it has been inactive."""
    return compute_daily_activity(
        *read_tables(spark, data_dir, TRANSACTIONS, BRANCHES), first_day, last_day
    )

"""Rule-based alerts per customer and day."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from caudal.functions.money import to_cents, from_cents
from caudal.functions.values import is_positive
from caudal.plans.views import current_transactions, is_approved
from caudal.sources.schemas import TRANSACTIONS
from caudal.sources.storage import resolve_output_folder, replace_table
from caudal.sources.tables import read_table


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds for the three alert rules. Amounts are in whole USD.

    ``large_amount``: a transaction reaches the reporting limit. ``structuring``: several transactions fall just
    below it within a few days. ``spike``: a daily total is far above the customer's recent baseline.
    """

    reporting_limit: int = 10_000
    structuring_floor: int = 7_000
    structuring_count: int = 3
    structuring_days: int = 7
    spike_deviations: float = 3.0
    spike_history_days: int = 30
    spike_active_days: int = 5

    def just_below_limit(self, cents: Column) -> Column:
        """Check whether an amount is in the structuring range, just below the reporting limit."""
        return (cents >= self.structuring_floor * 100) & (
            cents < self.reporting_limit * 100
        )


DEFAULT_THRESHOLDS = AlertThresholds()


def filter_monitored_transactions(transactions_df: DataFrame) -> DataFrame:
    """Keep current, approved, positive transactions that have a customer and a date, and add ``cents``."""
    has_required_fields = (
        col("customer_id").isNotNull() & col("transaction_date").isNotNull()
    )
    monitored_df = current_transactions(transactions_df).filter(
        is_approved() & is_positive("amount") & has_required_fields
    )
    return monitored_df.withColumn("cents", to_cents("amount"))


def generate_alerts(
    transactions_df: DataFrame, limits: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per customer, day and triggered rule, with the count and sum of the triggering transactions.

    Transactions are aggregated by day first, so each window partition has at most one row per day, even for
    high-volume customers.
    """
    cents = col("cents")
    is_large = cents >= limits.reporting_limit * 100
    is_near_limit = limits.just_below_limit(cents)
    daily_df = (
        filter_monitored_transactions(transactions_df)
        .groupBy("customer_id", col("transaction_date").alias("alert_date"))
        .agg(
            count("*").alias("rows"),
            F.sum(cents).alias("cents"),
            count_if(is_large).alias("large_rows"),
            F.sum(when(is_large, cents)).alias("large_cents"),
            count_if(is_near_limit).alias("near_rows"),
            F.sum(when(is_near_limit, cents)).alias("near_cents"),
        )
        .withColumn("day", unix_date("alert_date"))
    )

    customer_window = Window.partitionBy("customer_id").orderBy("day")
    structuring_window = customer_window.rangeBetween(1 - limits.structuring_days, 0)
    history_window = customer_window.rangeBetween(-limits.spike_history_days, -1)
    spike_threshold = avg(cents).over(
        history_window
    ) + limits.spike_deviations * stddev_samp(cents).over(history_window)
    rolling_stats_df = daily_df.withColumns(
        {
            "recent_near_rows": F.sum("near_rows").over(structuring_window),
            "recent_near_cents": F.sum("near_cents").over(structuring_window),
            "active_days": count("*").over(history_window),
            "usual_ceiling": spike_threshold,
        }
    )

    def build_alert(rule: str, condition: Column, col_prefix: str) -> Column:
        row_count = col(f"{col_prefix}rows")
        amount = from_cents(f"{col_prefix}cents")
        return when(
            condition,
            struct(
                lit(rule).alias("rule"),
                row_count.alias("transactions"),
                amount.alias("amount"),
            ),
        )

    is_structuring = (col("near_rows") > 0) & (
        col("recent_near_rows") >= limits.structuring_count
    )
    # The 1e-6 cent tolerance prevents floating-point error from flagging a total equal to the threshold.
    is_spike = (col("active_days") >= limits.spike_active_days) & (
        cents > col("usual_ceiling") + 1e-6
    )
    alerts = array(
        build_alert("large_amount", col("large_rows") > 0, "large_"),
        build_alert("structuring", is_structuring, "recent_near_"),
        build_alert("spike", is_spike, ""),
    )
    return rolling_stats_df.select("customer_id", "alert_date", inline(alerts)).filter(
        col("rule").isNotNull()
    )


def aml_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    limits: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Generate large-amount, structuring and spike alerts and overwrite the alerts table."""
    alerts_df = generate_alerts(read_table(spark, data_dir, TRANSACTIONS), limits)
    return replace_table(
        alerts_df, f"{resolve_output_folder(spark, out_dir)}/aml_alerts"
    )

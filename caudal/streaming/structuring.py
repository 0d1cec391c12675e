"""Streaming structuring alerts: detect several postings just below the reporting limit within a week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from caudal.functions.dates import MICROS_PER_DAY
from caudal.functions.money import MONEY, decimal_cents, from_cents
from caudal.operators.bounded import collect_distinct_values
from caudal.operators.combine import lookup
from caudal.operators.trailing import with_trailing_totals
from caudal.plans.aml.alerts import DEFAULT_THRESHOLDS, AlertThresholds
from caudal.sources.schemas import LEDGER
from caudal.sources.storage import resolve_output_folder
from caudal.streaming.feeds import DEFAULT_BATCHES, run_available_now, read_table_stream
from caudal.streaming.sinks import BatchTable, build_foreach_batch_writer
from caudal.streaming.state import pin_parameters

_REQUIRED_LIMITS = (
    "reporting_limit",
    "structuring_floor",
    "structuring_count",
    "structuring_days",
)
_INPUT_COLUMNS = ["entry_id", "customer_id", "posted_at", "amount"]
_ENTRY_SCHEMA = "entry_id bigint, customer_id string, posted_at timestamp"
_ALERT_SCHEMA = f"{_ENTRY_SCHEMA}, window_entries bigint, window_amount {MONEY}"


class StructuringAlerts:
    """Alert store with one alert per suspect entry whose trailing window reaches the suspect count threshold.

    Suspect entries are partitioned into time buckets (``slot``) of the same length as the window. A new entry can only
    affect its customer's windows in its own bucket and the next, so each micro-batch recomputes only those windows, no
    matter how late the entry arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None,
        limits: AlertThresholds = DEFAULT_THRESHOLDS,
    ):
        self.folder = f"{resolve_output_folder(spark, out_dir)}/structuring"
        pin_parameters(
            spark,
            self.folder,
            **{name: getattr(limits, name) for name in _REQUIRED_LIMITS},
        )
        self._limits = limits
        self._suspects = BatchTable(
            spark,
            f"{self.folder}/suspects",
            f"{_ENTRY_SCHEMA}, cents bigint, slot bigint",
            ["slot"],
        )
        self._alerts = BatchTable(spark, f"{self.folder}/alerts", _ALERT_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of suspect entries and create or update the affected alerts."""
        window_micros = self._limits.structuring_days * MICROS_PER_DAY
        new_suspects_df = self._suspects.write(
            batch_df.withColumn(
                "slot", floor(unix_micros("posted_at") / window_micros)
            ),
            batch_id,
        )
        required_slots_df = (
            new_suspects_df.withColumn("step", explode(lit([-1, 0, 1])))
            .groupBy("customer_id", (col("slot") + col("step")).alias("slot"))
            .agg((F.max("step") >= 0).alias("affected"))
        )
        candidates_df = (
            self._suspects.read()
            .filter(
                col("slot").isin(collect_distinct_values(required_slots_df, "slot"))
            )
            .drop("batch_no")
        )
        window_input_df = lookup(
            candidates_df, required_slots_df, ["customer_id", "slot"], "inner"
        ).distinct()

        windowed_df = with_trailing_totals(
            window_input_df, "customer_id", "posted_at", "cents", window_micros
        )
        alerts_df = windowed_df.filter(
            col("affected") & (col("window_rows") >= self._limits.structuring_count)
        )
        metric_columns = {
            "window_entries": col("window_rows"),
            "window_amount": from_cents("window_sum"),
        }
        self._alerts.write(alerts_df.withColumns(metric_columns), batch_id)

    def writer(self, ledger_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that generates the alerts, without starting it."""
        entries_df = ledger_df.select(
            "entry_id",
            "customer_id",
            "posted_at",
            decimal_cents("amount").alias("cents"),
        )
        suspects_df = entries_df.filter(
            col("customer_id").isNotNull() & self._limits.just_below_limit(col("cents"))
        )
        return build_foreach_batch_writer(suspects_df, self.apply, self.folder)

    def read(self) -> DataFrame:
        """Return the latest version of each alert. Windows only gain entries, so alerts are never retracted."""
        return self._alerts.latest(["entry_id"])


def stream_aml_structuring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    limits: AlertThresholds = DEFAULT_THRESHOLDS,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Generate structuring alerts from a stream of ledger postings just below the reporting limit."""
    alerts = StructuringAlerts(spark, out_dir, limits)
    run_available_now(
        alerts.writer(
            read_table_stream(
                spark, data_dir, LEDGER, alerts.folder, batches, _INPUT_COLUMNS
            )
        )
    )
    return alerts.read()

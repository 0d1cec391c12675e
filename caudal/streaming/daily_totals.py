"""Streaming daily totals per channel."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, datediff, when
from pyspark.sql.streaming import DataStreamWriter

from caudal.functions.money import MONEY, to_cents, from_cents
from caudal.functions.values import sum_or_zero
from caudal.plans.views import is_approved, is_rejected
from caudal.session import SHUFFLE_PARTITIONS, clone_session
from caudal.sources.schemas import TRANSACTIONS
from caudal.sources.storage import resolve_output_folder
from caudal.streaming.feeds import DEFAULT_BATCHES, run_available_now, read_table_stream
from caudal.streaming.sinks import BatchTable, build_foreach_batch_writer
from caudal.streaming.state import pin_parameters

ALLOWED_LATENESS_DAYS = 7
STATE_PARTITIONS = 4
_GROUP_KEY = ["transaction_date", "channel"]
_INPUT_COLUMNS = [*_GROUP_KEY, "amount", "status", "load_date"]
_TOTALS_SCHEMA = f"""
    transaction_date date, channel string, transactions bigint, rejected bigint, approved_amount {MONEY},
    late_rows bigint, late_approved_amount {MONEY}
"""


def compute_channel_totals(
    transactions: DataFrame, days_open: int = ALLOWED_LATENESS_DAYS
) -> DataFrame:
    """Aggregate a streaming or batch DataFrame by day and channel, counting late-arriving rows separately."""
    is_late = datediff("load_date", "transaction_date") > days_open

    def sum_approved_amount(condition: Column) -> Column:
        return from_cents(
            sum_or_zero(when(condition & is_approved(), to_cents("amount")))
        )

    return (
        transactions.filter(col("transaction_date").isNotNull())
        .groupBy(*_GROUP_KEY)
        .agg(
            count_if(~is_late).alias("transactions"),
            count_if(~is_late & is_rejected()).alias("rejected"),
            sum_approved_amount(~is_late).alias("approved_amount"),
            count_if(is_late).alias("late_rows"),
            sum_approved_amount(is_late).alias("late_approved_amount"),
        )
    )


class DailyTotals:
    """Persisted totals, updated by each micro-batch. The state store holds one running aggregate per day and channel."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None,
        days_open: int = ALLOWED_LATENESS_DAYS,
    ):
        self.folder = f"{resolve_output_folder(spark, out_dir)}/daily_totals"
        pin_parameters(spark, self.folder, days_open=days_open)
        self._days_open = days_open
        self._totals = BatchTable(spark, f"{self.folder}/totals", _TOTALS_SCHEMA)

    def writer(self, transactions: DataFrame) -> DataStreamWriter:
        """Build the stream writer that updates the totals, without starting it."""
        totals = compute_channel_totals(transactions, self._days_open)
        return build_foreach_batch_writer(
            totals, self._totals.write, self.folder
        ).outputMode("update")

    def read(self) -> DataFrame:
        """Return the latest totals for each day and channel."""
        return self._totals.latest(_GROUP_KEY)


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days_open: int = ALLOWED_LATENESS_DAYS,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain daily totals per channel, counting rows loaded more than ``days_open`` days late separately."""
    totals = DailyTotals(spark, out_dir, days_open)
    # Spark opens one state store per shuffle partition, and this state is far too small for a cluster-sized partition count.
    stream_spark = clone_session(spark, {SHUFFLE_PARTITIONS: STATE_PARTITIONS})
    run_available_now(
        totals.writer(
            read_table_stream(
                stream_spark,
                data_dir,
                TRANSACTIONS,
                totals.folder,
                batches,
                _INPUT_COLUMNS,
            )
        )
    )
    return totals.read()

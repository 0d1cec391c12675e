"""Reconcile the transaction stream with the ledger stream.

A stream-stream outer join requires a watermark, which would drop late postings and hold back the last rows of the
stream. Instead, both sides are unioned into one running aggregate per transaction id and date window. Either side can
arrive first, a micro-batch touches only its own keys, and skewed ids are partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lit,
    pmod,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from caudal.functions.dates import utc_day
from caudal.functions.money import MONEY, decimal_cents, from_cents
from caudal.functions.values import sum_or_zero
from caudal.operators.combine import lookup, union_by_name
from caudal.operators.versions import latest_per_key
from caudal.plans.views import is_approved
from caudal.session import map_concurrently
from caudal.sources.schemas import LEDGER, TRANSACTIONS
from caudal.sources.storage import resolve_output_folder
from caudal.streaming.feeds import DEFAULT_BATCHES, run_available_now, read_table_stream
from caudal.streaming.sinks import BatchTable, build_foreach_batch_writer
from caudal.streaming.state import (
    deduplicate_stream,
    pin_parameters,
    create_stateful_session,
)

POSTING_WINDOW_DAYS = 3
_INPUT_COLUMNS = {
    TRANSACTIONS: ["row_id", "transaction_id", "transaction_date", "status"],
    LEDGER: ["entry_id", "transaction_id", "posted_at", "amount"],
}
_TRANSACTION_KEY = ["transaction_id", "transaction_date"]
_OUTPUT_SCHEMA = f"""
    row_id bigint, transaction_id string, transaction_date date,
    entries bigint, posted_amount {MONEY}, first_posted_at timestamp, outcome string, kind string
"""


def _window_start(day: Column, window_days: int) -> Column:
    return date_sub(day, pmod(unix_date(day), lit(window_days)))


def _aggregate_day_totals(day: Column, days_to_post: int) -> Column:
    """Build a struct that aggregates the approved rows dated ``day`` and the postings within its posting window."""
    is_on_time = datediff("posted_on", day).between(0, days_to_post - 1)
    return struct(
        day.alias("transaction_date"),
        count(when(col("transaction_date") == day, col("row_id"))).alias("rows"),
        count(when(is_on_time, col("entry_id"))).alias("entries"),
        from_cents(sum_or_zero(when(is_on_time, col("cents")))).alias("posted_amount"),
        F.min(when(is_on_time, col("posted_at"))).alias("first_posted_at"),
    )


def _posting_status() -> Column:
    return when(col("entries") > 0, "posted").when(col("entries") == 0, "overdue")


def compute_posting_outcomes(
    approved: DataFrame, postings: DataFrame, days_to_post: int
) -> DataFrame:
    """For each approved id and date, aggregate the distinct postings in the ``days_to_post`` UTC days starting on that date.

    A posting counts toward every date for which it is on time. Dates are aggregated together in tumbling windows of that
    length, so a posting is shuffled to at most two windows instead of once per date. Inputs may be streaming or batch.
    """
    window_days = max(days_to_post, 1)
    window_starts = array(
        *[
            _window_start(date_sub("posted_on", lag_days), window_days)
            for lag_days in (0, window_days - 1)
        ]
    )
    dated_postings = postings.withColumns(
        {"posted_on": utc_day("posted_at"), "cents": decimal_cents("amount")}
    )
    combined = union_by_name(
        [
            approved.withColumn(
                "span_start", _window_start(col("transaction_date"), window_days)
            ),
            dated_postings.withColumn(
                "span_start", explode(array_distinct(window_starts))
            ),
        ]
    )
    daily_aggs = array(
        *[
            _aggregate_day_totals(date_add("span_start", offset), days_to_post)
            for offset in range(window_days)
        ]
    )
    window_totals = combined.groupBy("transaction_id", "span_start").agg(
        daily_aggs.alias("days")
    )
    daily_totals = window_totals.select("transaction_id", inline("days"))
    return (
        daily_totals.filter(col("rows") > 0)
        .withColumn("outcome", _posting_status())
        .drop("rows")
    )


class PostingMonitor:
    """Persisted approved rows and their posting outcomes. ``overdue`` becomes ``posted`` if an on-time entry arrives later."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None,
        days_to_post: int = POSTING_WINDOW_DAYS,
    ):
        self.folder = f"{resolve_output_folder(spark, out_dir)}/posting_monitor"
        pin_parameters(spark, self.folder, days_to_post=days_to_post)
        self._days = days_to_post
        self._stored = BatchTable(
            spark, f"{self.folder}/outcomes", _OUTPUT_SCHEMA, ["kind"]
        )

    def writer(self, transactions: DataFrame, ledger: DataFrame) -> DataStreamWriter:
        """Build the stream writer that updates outcomes from both feeds, without starting it."""
        approved = transactions.filter(
            is_approved() & col("transaction_date").isNotNull()
        ).select("row_id", *_TRANSACTION_KEY)
        postings = ledger.filter(col("transaction_id").isNotNull()).select(
            *_INPUT_COLUMNS[LEDGER]
        )
        outcomes = compute_posting_outcomes(
            approved, deduplicate_stream(postings, "entry_id"), self._days
        )
        combined = union_by_name(
            [
                approved.withColumn("kind", lit("row")),
                outcomes.withColumn("kind", lit("outcome")),
            ]
        )
        return build_foreach_batch_writer(
            combined, self._stored.write, self.folder
        ).outputMode("update")

    def read(self) -> DataFrame:
        """Return the current outcome of every approved row."""
        stored = self._stored.read()
        is_transaction = col("kind") == "row"
        totals = latest_per_key(
            stored.filter(~is_transaction), _TRANSACTION_KEY, ["batch_no"]
        ).drop("row_id", "outcome", "kind", "batch_no")
        matched = lookup(
            stored.filter(is_transaction).select("row_id", *_TRANSACTION_KEY),
            totals,
            _TRANSACTION_KEY,
        )
        return matched.withColumn("outcome", _posting_status()).drop("transaction_date")


def stream_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    days_to_post: int = POSTING_WINDOW_DAYS,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally reconcile transactions with ledger postings and flag those not posted on time."""
    monitor = PostingMonitor(spark, out_dir, days_to_post)
    stream_spark = create_stateful_session(spark)

    def read_stream(table: str) -> DataFrame:
        return read_table_stream(
            stream_spark,
            data_dir,
            table,
            monitor.folder,
            batches,
            _INPUT_COLUMNS[table],
        )

    run_available_now(
        monitor.writer(*map_concurrently(stream_spark, read_stream, _INPUT_COLUMNS))
    )
    return monitor.read()

"""Track reconciliation breaks between the warehouse and the core ledger.

A transaction's gap is its approved warehouse amount minus its total ledger postings. A break opens on the day the
absolute gap exceeds one cent, and clears on the day late-arriving rows bring it back within tolerance.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_seconds,
    to_date,
    unix_date,
    when,
    zeroifnull,
)

from caudal.functions.dates import month_start, utc_day
from caudal.functions.money import decimal_cents, to_cents, from_cents
from caudal.functions.values import sum_or_zero
from caudal.operators.combine import union_by_name
from caudal.operators.versions import latest_per_key
from caudal.plans.nights import (
    Fingerprints,
    find_changed_nights,
    split_into_batches,
    is_in_nights,
    compute_night_fingerprints,
)
from caudal.plans.restating import DerivedTable
from caudal.plans.views import is_approved
from caudal.sources.history import HistoryTable
from caudal.sources.schemas import LEDGER, TRANSACTIONS
from caudal.sources.storage import materialize, resolve_output_folder
from caudal.sources.tables import read_tables

TOLERANCE_CENTS = 1
_ID_COLUMN = "transaction_id"
_ARRIVAL_FIELDS = {
    _ID_COLUMN: "string",
    "day": "date",
    "month": "date",
    "booked": "struct<row_id: bigint, cents: bigint>",
    "posted": "bigint",
    "batch_no": "int",
}


def _derive_breaks(arrivals: DataFrame) -> DataFrame:
    """Derive one row per break from each transaction's daily arrivals. For reprocessed days, the latest batch wins."""
    transaction_window = Window.partitionBy(_ID_COLUMN).orderBy("day")
    gap = zeroifnull(F.max("booked").over(transaction_window)["cents"]) - F.sum(
        "posted"
    ).over(transaction_window)
    is_open = F.abs(col("gap")) > TOLERANCE_CENTS
    # Gaps and islands: a break's open days and its clearing day share the same count of preceding reconciled days.
    episode = count_if(~is_open).over(
        transaction_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    open_day = when(is_open, col("day"))
    return (
        latest_per_key(arrivals, [_ID_COLUMN, "day"], ["batch_no"])
        .withColumn("gap", gap)
        .withColumn("episode", episode)
        .groupBy(_ID_COLUMN, "episode")
        .agg(
            F.min(open_day).alias("opened_on"),
            F.min(when(~is_open, col("day"))).alias("cleared_on"),
            from_cents(min_by("gap", open_day)).alias("opening_gap"),
            from_cents(max_by("gap", open_day)).alias("last_gap"),
        )
        .dropna(subset="opened_on")
        .withColumn("month", month_start("opened_on"))
        .drop("episode")
    )


class BreakRegister:
    """Stores open and cleared breaks, partitioned by opening month, and the arrival history they are derived from.

    An open break is carried forward between runs and re-evaluated when a new row arrives for its transaction.
    """

    def __init__(self, spark: SparkSession, folder: str):
        arrivals = HistoryTable(
            spark, f"{folder}/break_arrivals", _ARRIVAL_FIELDS, _ID_COLUMN, "batch_no"
        )
        self.table = DerivedTable(
            arrivals,
            _derive_breaks,
            "month",
            f"{folder}/break_register",
            f"{folder}/break_progress",
        )

    def process(
        self, bookings: DataFrame, postings: DataFrame, days: Fingerprints
    ) -> None:
        """Ingest the bookings and postings that arrived on ``days``, aggregated per transaction and day."""
        in_batch = is_in_nights(days, "day")
        batch_no = self.table.log.batches
        daily_arrivals = (
            union_by_name(
                [bookings.filter(in_batch), postings.filter(in_batch).distinct()]
            )
            .groupBy(_ID_COLUMN, "day")
            .agg(F.max("booked").alias("booked"), sum_or_zero("posted").alias("posted"))
            .withColumns({"month": month_start("day"), "batch_no": lit(batch_no)})
        )
        self.table.take_in(materialize(daily_arrivals), [batch_no], days)

    def read(self) -> DataFrame:
        """Return the register, with open breaks aged as of the last processed day."""
        aging_end_date = coalesce("cleared_on", lit(self.table.log.last_night()))
        return (
            self.table.read()
            .drop("month")
            .withColumn("days_open", datediff(aging_end_date, "opened_on"))
        )


def _booking_struct() -> Column:
    return struct(
        "row_id", zeroifnull(when(is_approved(), to_cents("amount"))).alias("cents")
    )


def _posting_time_filter(days: Fingerprints) -> Column:
    """Return a ``posted_at`` range filter for entries arriving on ``days``. Unlike a ``day`` filter, it prunes files."""
    first_day, last_day = (
        unix_date(to_date(lit(day))).cast("long") for day in (min(days), max(days))
    )
    start = timestamp_seconds((first_day - 1) * 86_400)
    end = timestamp_seconds(last_day * 86_400)
    return (col("posted_at") >= start) & (col("posted_at") < end)


def nightly_break_register(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    through: date | None = None,
    days_per_batch: int = 200,
) -> DataFrame:
    """Maintain the register of breaks between warehouse and ledger: open, carry forward, age and clear them.

    New or changed days are processed up to and including ``through``. The arrival date is the load date for a
    warehouse row, and the day after posting for a ledger entry.
    """
    transactions, ledger = read_tables(spark, data_dir, TRANSACTIONS, LEDGER)
    bookings = transactions.select(
        _ID_COLUMN,
        col("load_date").alias("day"),
        "row_id",
        _booking_struct().alias("booked"),
    )
    postings = ledger.dropna(subset=_ID_COLUMN).select(
        _ID_COLUMN,
        date_add(utc_day("posted_at"), 1).alias("day"),
        "entry_id",
        decimal_cents("amount").alias("posted"),
    )
    fingerprints = compute_night_fingerprints(
        union_by_name([bookings, postings]), ["row_id", "entry_id"], "day"
    )
    register = BreakRegister(spark, resolve_output_folder(spark, out_dir))
    for days in split_into_batches(
        find_changed_nights(fingerprints, register.table.log.finished, through),
        days_per_batch,
    ):
        # Although posted_at isn't selected, Spark resolves it below the projection and pushes the filter to the scan.
        register.process(bookings, postings.filter(_posting_time_filter(days)), days)
    return register.read()

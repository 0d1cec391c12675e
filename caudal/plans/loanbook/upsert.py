"""The nightly incremental load of the loan book."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from caudal.operators.versions import latest_per_key
from caudal.plans.loanbook.changes import CHANGE_ORDER, is_delete
from caudal.plans.nights import (
    Fingerprints,
    CheckpointLog,
    find_changed_nights,
    split_into_batches,
    is_in_nights,
    compute_night_fingerprints,
)
from caudal.sources.history import HistoryTable
from caudal.sources.schemas import LOAN_CHANGES, LOAN_FIELDS, LOANS
from caudal.sources.storage import resolve_output_folder
from caudal.sources.tables import conform_to_schema, read_tables

# Deleted loans are kept as tombstones so that an older, late-arriving change cannot reinsert them.
_STORED_FIELDS = {
    **LOAN_FIELDS,
    "effective_date": "date",
    "change_id": "bigint",
    "deleted": "boolean",
    "batch_no": "int",
}


class LoanBook:
    """A merge-on-read loan table, with one partition for the initial snapshot and one per batch of changes.

    Changes are spread across the whole table, so rewriting it for each batch would cause heavy write amplification.
    Readers take each loan's latest row from committed batches only, so they never see a partial merge.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.versions = HistoryTable(
            spark, f"{folder}/loan_book", _STORED_FIELDS, "loan_id", "batch_no"
        )
        self.log = CheckpointLog(spark, f"{folder}/loan_book_progress")

    def start_from(self, loans_df: DataFrame) -> None:
        """Write the initial snapshot unless one already exists. Any change takes precedence over its rows."""
        if not self.log.batches:
            self._add(
                latest_per_key(loans_df, ["loan_id"]).withColumn("deleted", lit(False)),
                {},
            )

    def merge(self, changes_df: DataFrame, nights: Fingerprints) -> None:
        """Apply the inserts, updates and deletes that arrived on the given nights."""
        batch_df = latest_per_key(
            changes_df.filter(is_in_nights(nights)), ["loan_id"], CHANGE_ORDER
        )
        self._add(batch_df.withColumn("deleted", is_delete()), nights)

    def _add(self, df: DataFrame, nights: Fingerprints) -> None:
        batch_no = self.log.batches
        self.versions.replace(
            conform_to_schema(df.withColumn("batch_no", lit(batch_no)), _STORED_FIELDS),
            [batch_no],
        )
        self.log.record(nights)

    def loans(self) -> DataFrame:
        """Return the latest version of each non-deleted loan, with the id of its last change."""
        committed_df = self.versions.read().filter(col("batch_no") < self.log.batches)
        current_df = latest_per_key(committed_df, ["loan_id"], CHANGE_ORDER).filter(
            ~col("deleted")
        )
        return current_df.select(*LOAN_FIELDS, col("change_id").alias("last_change_id"))


def loan_book_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    through: date | None = None,
    nights_per_batch: int = 31,
) -> DataFrame:
    """Upsert the changes from new or updated nightly loads into the loan book and return its current state."""
    loans_df, changes_df = read_tables(spark, data_dir, LOANS, LOAN_CHANGES)
    loan_book = LoanBook(spark, resolve_output_folder(spark, out_dir))
    loan_book.start_from(loans_df)
    pending_nights = find_changed_nights(
        compute_night_fingerprints(changes_df, ["change_id"]),
        loan_book.log.finished,
        through,
    )
    for nights in split_into_batches(pending_nights, nights_per_batch):
        loan_book.merge(changes_df, nights)
    return loan_book.loans()

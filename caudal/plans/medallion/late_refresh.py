"""Incrementally refresh daily branch totals for late-arriving and re-sent transactions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from caudal.functions.dates import month_start
from caudal.functions.money import to_cents, from_cents
from caudal.functions.values import null_to_false, sum_or_zero
from caudal.operators.combine import lookup
from caudal.plans.nights import (
    Fingerprints,
    find_changed_nights,
    is_in_nights,
    compute_night_fingerprints,
)
from caudal.plans.restating import DerivedTable
from caudal.plans.views import current_transactions, is_approved
from caudal.sources.history import HistoryTable
from caudal.sources.schemas import TRANSACTIONS
from caudal.sources.storage import (
    materialize,
    resolve_output_folder,
    read_parquet_or_empty,
    replace_table,
)
from caudal.sources.tables import read_table

INITIAL_LOAD_END_DATE = date(2026, 3, 31)
_GROUP_KEY = ["transaction_date", "branch_id"]
_HISTORY_FIELDS = {
    "transaction_id": "string",
    "row_id": "bigint",
    "month": "date",
    "transaction_date": "date",
    "branch_id": "string",
    "approved_cents": "bigint",
    "batch_no": "int",
}


def _totals(versions: DataFrame) -> DataFrame:
    grouped = current_transactions(versions).groupBy("month", *_GROUP_KEY)
    totals = grouped.agg(
        count("*").alias("transactions"),
        from_cents(sum_or_zero("approved_cents")).alias("approved_amount"),
    )
    return totals.hint("rebalance", "month")


class BranchTotals:
    """Gold branch totals partitioned by month, backed by a narrow history table of each transaction's contribution."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._first_build = f"{folder}/gold_branch_totals_first_build"
        history = HistoryTable(
            spark,
            f"{folder}/counted_transactions",
            _HISTORY_FIELDS,
            "transaction_id",
            "batch_no",
        )
        path = f"{folder}/gold_branch_totals"
        checkpoint_path = f"{folder}/gold_progress"
        self.gold = DerivedTable(
            history, _totals, "month", path, checkpoint_path, compare_first=True
        )

    def fold_in(
        self,
        transactions: DataFrame,
        load_fingerprints: Fingerprints,
        through: date | None = None,
    ) -> None:
        """Merge new or changed loads, up to ``through``, into the gold table.

        A re-sent transaction is removed from the totals for its previous date and branch, which may differ from
        those of its new version. A snapshot of the initial build is saved.
        """
        checkpoint = self.gold.log
        changed_loads = find_changed_nights(
            load_fingerprints, checkpoint.finished, through
        )
        if changed_loads or not checkpoint.batches:
            derived_columns = {
                "month": month_start("transaction_date"),
                "approved_cents": when(is_approved(), to_cents("amount")),
                "batch_no": lit(checkpoint.batches),
            }
            updates = current_transactions(
                transactions.filter(is_in_nights(changed_loads, "load_date"))
            ).withColumns(derived_columns)
            self.gold.take_in(
                materialize(updates.select(*_HISTORY_FIELDS)),
                [checkpoint.batches],
                changed_loads,
            )
        if checkpoint.batches == 1:
            replace_table(self.gold.read(), self._first_build)

    def restatements(self) -> DataFrame:
        """Join the current totals to the initial build and flag rows that differ as ``restated``."""
        current = self.gold.read().drop("month")
        initial = read_parquet_or_empty(self._spark, self._first_build, current.schema)
        is_restated = (col("transactions") != col("transactions_before")) | (
            col("approved_amount") != col("amount_before")
        )
        joined = lookup(
            current,
            initial.toDF(*_GROUP_KEY, "transactions_before", "amount_before"),
            _GROUP_KEY,
            nulls_match=True,
        )
        return joined.withColumn("restated", null_to_false(is_restated))


def gold_late_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_build_through: date = INITIAL_LOAD_END_DATE,
) -> DataFrame:
    """Build daily branch totals, merge all later loads, and flag the restated totals."""
    transactions = read_table(spark, data_dir, TRANSACTIONS)
    load_fingerprints = compute_night_fingerprints(
        transactions, ["row_id"], "load_date"
    )
    totals = BranchTotals(spark, resolve_output_folder(spark, out_dir))
    totals.fold_in(transactions, load_fingerprints, first_build_through)
    totals.fold_in(transactions, load_fingerprints)
    return totals.restatements()

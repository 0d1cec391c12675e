"""Reconciliation by transaction and by daily control total."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, when, zeroifnull

from caudal.functions.money import decimal_cents, to_cents, from_cents
from caudal.functions.values import sum_or_zero
from caudal.operators.combine import union_by_name
from caudal.plans.views import current_transactions, is_approved, deduplicate_ledger
from caudal.sources.schemas import LEDGER, TRANSACTIONS
from caudal.sources.storage import resolve_output_folder, replace_table
from caudal.sources.tables import read_tables

TOLERANCE_CENTS = 1


def compare_totals(
    warehouse: DataFrame, core: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return each side's row count and total ``cents`` per key, with the difference as ``gap_cents``.

    Null keys are grouped like any other value. Both sides are unioned and go through one partial aggregation,
    which, unlike an outer join, cannot fan out when a key is duplicated on both sides.
    """
    combined = union_by_name(
        [
            warehouse.select(*key_columns, zeroifnull("cents").alias("warehouse")),
            core.select(*key_columns, zeroifnull("cents").alias("core")),
        ]
    )
    return combined.groupBy(*key_columns).agg(
        count("warehouse").alias("warehouse_rows"),
        count("core").alias("core_rows"),
        sum_or_zero("warehouse").alias("warehouse_cents"),
        sum_or_zero("core").alias("core_cents"),
        (sum_or_zero("warehouse") - sum_or_zero("core")).alias("gap_cents"),
    )


def _report_columns() -> list[Column | str]:
    return [
        "warehouse_rows",
        "core_rows",
        from_cents("warehouse_cents").alias("warehouse_amount"),
        from_cents("core_cents").alias("core_amount"),
        from_cents("gap_cents").alias("gap"),
    ]


def match_transactions(
    transactions: DataFrame, ledger: DataFrame, tolerance_cents: int = TOLERANCE_CENTS
) -> DataFrame:
    """Return the ``outcome`` for each approved or posted transaction id. Re-sent rows count as duplicates."""
    warehouse = transactions.filter(is_approved()).withColumn(
        "cents", to_cents("amount")
    )
    referenced_entries = ledger.filter(col("transaction_id").isNotNull())
    core = deduplicate_ledger(
        referenced_entries, "transaction_id", decimal_cents("amount").alias("cents")
    )
    outcome = (
        when(col("core_rows") == 0, "warehouse_only")
        .when(col("warehouse_rows") == 0, "core_only")
        .when(greatest("warehouse_rows", "core_rows") > 1, "duplicated")
        .when(F.abs("gap_cents") <= tolerance_cents, "matched")
        .otherwise("different")
    )
    totals = compare_totals(warehouse, core, ["transaction_id"])
    return totals.select("transaction_id", *_report_columns(), outcome.alias("outcome"))


def compute_control_totals(
    transactions: DataFrame, ledger: DataFrame, tolerance_cents: int = TOLERANCE_CENTS
) -> DataFrame:
    """Compare warehouse and ledger totals per branch and business day.

    A ``running_gap`` that returns to 0 indicates a timing difference.
    """
    warehouse = (
        current_transactions(transactions)
        .filter(is_approved() & col("transaction_date").isNotNull())
        .withColumns(
            {"business_date": col("transaction_date"), "cents": to_cents("amount")}
        )
    )
    business_date = col("value_date").alias("business_date")
    core = deduplicate_ledger(
        ledger, "branch_id", business_date, decimal_cents("amount").alias("cents")
    )
    running_gap = F.sum("gap_cents").over(
        Window.partitionBy("branch_id").orderBy("business_date")
    )
    return compare_totals(warehouse, core, ["branch_id", "business_date"]).select(
        "branch_id",
        "business_date",
        *_report_columns(),
        from_cents(running_gap).alias("running_gap"),
        (F.abs("gap_cents") <= tolerance_cents).alias("balanced"),
    )


def reconcile_ledgers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tolerance_cents: int = TOLERANCE_CENTS,
) -> DataFrame:
    """Reconcile approved transactions with the ledger by id, and write the exceptions to a separate table."""
    output_folder = resolve_output_folder(spark, out_dir)
    match_results = match_transactions(
        *read_tables(spark, data_dir, TRANSACTIONS, LEDGER), tolerance_cents
    )
    outcomes = replace_table(match_results, f"{output_folder}/reconciliation")
    replace_table(
        outcomes.filter(col("outcome") != "matched"),
        f"{output_folder}/reconciliation_exceptions",
    )
    return outcomes


def reconcile_control_totals(
    spark: SparkSession, data_dir: str, *, tolerance_cents: int = TOLERANCE_CENTS
) -> DataFrame:
    """Compare daily control totals per branch between the warehouse and the ledger."""
    return compute_control_totals(
        *read_tables(spark, data_dir, TRANSACTIONS, LEDGER), tolerance_cents
    )

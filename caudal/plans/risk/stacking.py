"""Loan stacking: loans to the same borrower with overlapping terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from caudal.functions.money import to_cents, from_cents
from caudal.operators.intervals import Span, with_overlap_stats
from caudal.operators.versions import latest_per_key
from caudal.sources.schemas import LOANS
from caudal.sources.storage import materialize
from caudal.sources.tables import read_table


def compute_loan_stacking(loans: DataFrame) -> DataFrame:
    """For each loan, summarize the borrower's other loans that overlap its term and those active at its disbursement.

    A loan is active from disbursement through the day before maturity, regardless of balance or status. Rows are
    deduplicated by loan ID, keeping the latest. Loans with no borrower or an empty term are excluded.
    """
    required_cols = [
        "loan_id",
        "customer_id",
        "disbursement_date",
        "maturity_date",
        "original_amount",
    ]
    latest_loans = materialize(
        latest_per_key(loans, ["loan_id"]).select(*required_cols)
    )
    term = Span(unix_date("disbursement_date"), unix_date("maturity_date") - 1)
    return with_overlap_stats(
        latest_loans, ["customer_id"], term, to_cents("original_amount")
    ).select(
        "loan_id",
        "customer_id",
        col("overlaps").alias("overlapping_loans"),
        col("overlap_length").alias("overlap_days"),
        col("open_at_start").alias("running_at_start"),
        from_cents("weight_at_start").alias("principal_at_start"),
    )


def concurrent_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect loan stacking: for each loan, report the borrower's other concurrent loans and their principal."""
    return compute_loan_stacking(read_table(spark, data_dir, LOANS))

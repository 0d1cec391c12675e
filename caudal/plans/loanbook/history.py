"""SCD Type 2 history of each loan's delinquency classification."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from caudal import bank
from caudal.operators.versions import latest_per_key
from caudal.plans.loanbook.changes import is_delete, build_loan_versions
from caudal.sources.schemas import LOAN_CHANGES, LOANS
from caudal.sources.storage import resolve_output_folder, replace_table
from caudal.sources.tables import read_tables

CLASSIFICATION_COLUMNS = ("dpd_bucket", "status")


def build_classification_history(
    loans_df: DataFrame,
    changes_df: DataFrame,
    as_of: date = bank.AS_OF_DATE,
    tracked_columns: Sequence[Column | str] = CLASSIFICATION_COLUMNS,
) -> DataFrame:
    """Return one row per contiguous period in which a loan exists and its ``tracked_columns`` are unchanged.

    ``loans_df`` is the snapshot on ``as_of``, so changes on or before that date are ignored. ``valid_to`` is
    exclusive. Changes are first deduplicated to one per loan and day, which limits each window partition to
    the number of calendar days.
    """
    versions_df = build_loan_versions(
        loans_df, changes_df.filter(col("effective_date") > as_of)
    ).select(
        "loan_id",
        "change_id",
        coalesce("effective_date", lit(as_of)).alias("valid_from"),
        when(~is_delete(), struct(*tracked_columns)).alias("state"),
    )
    loan_window = Window.partitionBy("loan_id").orderBy("valid_from")
    periods_df = (
        latest_per_key(versions_df, ["loan_id", "valid_from"], ["change_id"])
        .withColumn(
            "unchanged", col("state").eqNullSafe(lag("state").over(loan_window))
        )
        .filter(~col("unchanged"))
        .withColumn("valid_to", lead("valid_from").over(loan_window))
        .filter(col("state").isNotNull())
    )
    return periods_df.select(
        "loan_id",
        row_number().over(loan_window).alias("version"),
        "valid_from",
        "valid_to",
        "state.*",
        col("valid_to").isNull().alias("is_current"),
    )


def loan_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = bank.AS_OF_DATE,
) -> DataFrame:
    """Rebuild and overwrite the auditable history of each loan's delinquency classification."""
    history_df = build_classification_history(
        *read_tables(spark, data_dir, LOANS, LOAN_CHANGES), as_of
    )
    return replace_table(
        history_df, f"{resolve_output_folder(spark, out_dir)}/loan_history"
    )

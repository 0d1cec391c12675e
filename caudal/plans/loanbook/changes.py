"""Helpers for the change data capture (CDC) feed. Each change holds the full after-image of the loan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from caudal.operators.combine import union_by_name

# These columns determine a loan's latest change, regardless of arrival order.
CHANGE_ORDER = ("effective_date", "change_id")


def is_delete() -> Column:
    """Return whether the change is a delete. Any other op is an upsert."""
    return col("op") == "D"


def build_loan_versions(loans_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Union the changes with the initial snapshot, whose rows become inserts with a null ``effective_date``."""
    return union_by_name(
        [
            changes_df,
            loans_df.withColumnRenamed("row_id", "change_id").withColumn(
                "op", lit("I")
            ),
        ]
    )

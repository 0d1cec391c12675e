"""Cross default: a borrower who defaults on one loan is in default on all of them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    unix_date,
    when,
)

from caudal import bank
from caudal.functions.credit import has_valid_dpd, is_default
from caudal.operators.intervals import Span, merge_intervals, overlap_join
from caudal.plans.loanbook.history import build_classification_history
from caudal.sources.schemas import LOAN_CHANGES, LOANS
from caudal.sources.storage import materialize
from caudal.sources.tables import read_tables

PROBATION_DAYS = 90
# End day for open-ended periods, later than any valid date.
_OPEN_END_SENTINEL = 2**40


def find_cross_default_periods(
    loans: DataFrame,
    changes: DataFrame,
    as_of: date = bank.AS_OF_DATE,
    probation_days: int = PROBATION_DAYS,
) -> DataFrame:
    """Return each contiguous period in which a loan is performing while its borrower is in default.

    ``loans`` is the loan book snapshot on ``as_of``, where the history starts. A borrower is in default while any of
    their loans is non-performing and for ``probation_days`` afterwards, which also applies to the cured loan.
    ``default_since`` is the start of the borrower's default. ``valid_to`` is exclusive, and null if no known change
    ends the period. A loan is attributed to its borrower on each day, and is excluded while its borrower or days past
    due are unknown.

    Each borrower's default intervals are merged before the join to their loans, which avoids a loan-to-loan self-join.
    """
    if probation_days < 0:
        raise ValueError("the probation can't be negative")

    def build_validity_span(extra_days: int) -> Span:
        last_day = unix_date("valid_to").cast("long") - 1 + extra_days
        return Span(
            unix_date("valid_from"), coalesce(last_day, lit(_OPEN_END_SENTINEL))
        )

    tracked_columns = [
        "customer_id",
        when(has_valid_dpd(), is_default()).alias("defaulted"),
    ]
    periods = materialize(
        build_classification_history(loans, changes, as_of, tracked_columns).dropna(
            subset="customer_id"
        )
    )
    defaults = materialize(
        merge_intervals(
            periods.filter("defaulted"),
            ["customer_id"],
            build_validity_span(probation_days),
            gap=1,
        )
    )
    loan_span = build_validity_span(0)
    default_span = Span(col("first"), col("last"))
    overlap = loan_span.common(default_span)
    return overlap_join(
        periods.filter(~col("defaulted")),
        defaults,
        ["customer_id"],
        loan_span,
        default_span,
    ).select(
        "loan_id",
        "customer_id",
        date_from_unix_date(default_span.first).alias("default_since"),
        date_from_unix_date(overlap.first).alias("valid_from"),
        date_from_unix_date(
            when(overlap.last < _OPEN_END_SENTINEL, overlap.last + 1).cast("int")
        ).alias("valid_to"),
    )


def cross_default_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = bank.AS_OF_DATE,
    probation_days: int = PROBATION_DAYS
) -> DataFrame:
    """Find the periods in which a performing loan is treated as defaulted because its borrower is in default."""
    return find_cross_default_periods(
        *read_tables(spark, data_dir, LOANS, LOAN_CHANGES), as_of, probation_days
    )

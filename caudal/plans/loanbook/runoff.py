"""Runoff ladder of the loan book's outstanding balance, for liquidity planning."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_sub,
    datediff,
    explode_outer,
    floor,
    greatest,
    last_day,
    least,
    lit,
    month,
    sequence,
    try_multiply,
    when,
    year,
)

from caudal import bank
from caudal.functions.money import to_cents, from_cents
from caudal.sources.schemas import LOANS
from caudal.sources.tables import read_table


def _cents_due_by(cutoff_date: Column, as_of: date) -> Column:
    """Return the cumulative cents due on a scheduled loan after ``as_of``, up to and including ``cutoff_date``."""

    def count_instalments(end_date: Column) -> Column:
        return greatest(
            floor(datediff(end_date, "disbursement_date") / bank.DAYS_PER_LOAN_MONTH),
            lit(0),
        )

    start_date = lit(as_of)
    scheduled_cents = try_multiply(
        "payment",
        count_instalments(greatest(cutoff_date, start_date))
        - count_instalments(start_date),
    )
    return when(cutoff_date >= col("maturity_date"), col("balance")).otherwise(
        least("balance", scheduled_cents)
    )


def build_runoff_ladder(
    loans_df: DataFrame, as_of: date = bank.AS_OF_DATE
) -> DataFrame:
    """Return the number of ``loans`` and the ``amount`` due per country, product, ``kind`` and month, ignoring interest.

    A scheduled loan owes an instalment every 30 days from disbursement and any remaining balance at maturity. Matured
    loans, and loans with invalid dates or instalments, report their full balance under a null month. Each month's
    amount is the difference of two running totals, so a loan yields one row per month and no distinct count is needed.
    """
    maturity_date = col("maturity_date")
    payment_cents = to_cents("monthly_payment")
    kind = (
        when(maturity_date <= as_of, "matured")
        .when(
            (maturity_date > col("disbursement_date")) & (payment_cents > 0),
            "scheduled",
        )
        .otherwise("unscheduled")
    )
    first_month = (as_of + timedelta(days=1)).replace(day=1)
    months_to_maturity = (
        (year(maturity_date) - first_month.year) * 12
        + month(maturity_date)
        - first_month.month
    )
    month_start = col("month_start")
    cents_due_in_month = _cents_due_by(last_day(month_start), as_of) - _cents_due_by(
        date_sub(month_start, 1), as_of
    )
    return (
        loans_df.withColumns(
            {
                "balance": to_cents("outstanding_balance"),
                "payment": payment_cents,
                "kind": kind,
            }
        )
        .filter(col("balance") > 0)
        .withColumn(
            "step",
            explode_outer(
                when(col("kind") == "scheduled", sequence(lit(0), months_to_maturity))
            ),
        )
        .withColumn("month_start", add_months(lit(first_month), "step"))
        .withColumn(
            "owed",
            when(month_start.isNull(), col("balance")).otherwise(cents_due_in_month),
        )
        .filter(col("owed") > 0)
        .groupBy("country_code", "product_type", "kind", "month_start")
        .agg(count("*").alias("loans"), from_cents(F.sum("owed")).alias("amount"))
    )


def loan_runoff_ladder(
    spark: SparkSession, data_dir: str, *, as_of: date = bank.AS_OF_DATE
) -> DataFrame:
    """Return the loan balance due in each month, per country and product."""
    return build_runoff_ladder(read_table(spark, data_dir, LOANS), as_of)

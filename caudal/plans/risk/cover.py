"""Payment coverage: a borrower's account inflows and outflows while each loan was active."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_sub,
    greatest,
    least,
    lit,
    try_divide,
    unix_date,
    when,
)

from caudal import bank
from caudal.functions.money import to_cents, from_cents
from caudal.functions.values import is_positive
from caudal.operators.intervals import Span, with_interval_sums
from caudal.operators.versions import latest_per_key
from caudal.plans.views import current_transactions, is_approved
from caudal.sources.schemas import LOANS, TRANSACTIONS
from caudal.sources.storage import materialize
from caudal.sources.tables import read_tables

WINDOW_DAYS = 365
INFLOW_TYPES = ("Crédito",)
OUTFLOW_TYPES = ("Débito", "Transferencia", "Pago")


def compute_payment_coverage(
    loans: DataFrame,
    transactions: DataFrame,
    as_of: date = bank.AS_OF_DATE,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Sum the borrower's cash flows over each loan's active days in the ``window_days`` ending on ``as_of``.

    A loan is active from disbursement through the day before maturity. Loans without a borrower or without an active
    day in the window are excluded. The latest version of each loan and transaction is used, and only approved
    transactions with a positive amount count. ``cover`` is the inflow divided by the instalments due over the
    ``observed_days``, or null if there is no instalment. A borrower's flows count in full toward each of their loans.
    """
    if window_days < 1:
        raise ValueError("the window must have at least one day")
    first_day = greatest("disbursement_date", lit(as_of - timedelta(window_days - 1)))
    last_day = least(date_sub("maturity_date", 1), lit(as_of))
    observed_span = Span(unix_date(first_day), unix_date(last_day))
    required_columns = ["customer_id", "disbursement_date", "maturity_date"]
    latest_loans = latest_per_key(loans, ["loan_id"]).select(
        "loan_id", *required_columns, "monthly_payment"
    )
    active_loans = materialize(
        latest_loans.dropna(subset=required_columns).filter(observed_span.is_filled())
    )

    cents = col("cents")
    transaction_type = col("transaction_type")
    flows = current_transactions(transactions).withColumn("cents", to_cents("amount"))
    measures = {
        "transactions": lit(1),
        "inflow": when(transaction_type.isin(*INFLOW_TYPES), cents),
        "outflow": when(transaction_type.isin(*OUTFLOW_TYPES), cents),
    }
    valid_flows = flows.filter(is_approved() & (cents > 0))
    transaction_day = unix_date("transaction_date")
    observed_days = observed_span.last - observed_span.first + 1
    amount_due = when(
        is_positive("monthly_payment"),
        col("monthly_payment") * observed_days / bank.DAYS_PER_LOAN_MONTH,
    )
    return with_interval_sums(
        active_loans,
        valid_flows,
        ["customer_id"],
        observed_span,
        transaction_day,
        measures,
    ).select(
        "loan_id",
        "customer_id",
        observed_days.alias("observed_days"),
        "transactions",
        from_cents("inflow").alias("inflow"),
        from_cents("outflow").alias("outflow"),
        try_divide(col("inflow") / 100, amount_due).alias("cover"),
    )


def loan_payment_cover(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = bank.AS_OF_DATE,
    window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute the ratio of borrower inflows to instalments due for each loan while it was active in the last year."""
    return compute_payment_coverage(
        *read_tables(spark, data_dir, LOANS, TRANSACTIONS), as_of, window_days
    )

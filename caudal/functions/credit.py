"""Column expressions for delinquency classification and straight-line amortization."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, greatest, least, lit, when

from caudal import bank
from caudal.functions.labels import bucketize
from caudal.functions.values import nan_to_null


def dpd_bucket(days_past_due: Column | str = "days_past_due") -> Column:
    """Return the loan's delinquency bucket, or null if days past due is null or negative."""
    return bucketize(days_past_due, bank.DPD_BUCKETS)


def loan_status(days_past_due: Column | str = "days_past_due") -> Column:
    """Return the loan's status (current, overdue or written off), or null if days past due is null or negative."""
    return bucketize(days_past_due, bank.LOAN_STATUSES)


def has_valid_dpd() -> Column:
    """Check whether days past due is known and non-negative. Risk metrics exclude all other loans."""
    return col("days_past_due") >= 0


def is_default() -> Column:
    """Check whether the loan is non-performing. This is the target label of the credit models."""
    return col("days_past_due") > bank.NPL_DAYS


def valid_score() -> Column:
    """Return the credit score, or null if it is out of range."""
    score = col("credit_score")
    return when(score.between(bank.MIN_SCORE, bank.MAX_SCORE), score)


def repayment_schedule(
    as_of: date, speed: Column | float = 1.0, markup: Column | float = 1.0
) -> dict[str, Column]:
    """Return the term, elapsed fraction, balance and instalment under interest-free, straight-line amortization.

    ``speed`` above 1 models early repayment and ``markup`` above 1 adds fees to the instalment. All
    values are null unless the maturity date is after the disbursement date.
    """
    term_days = datediff("maturity_date", "disbursement_date")
    term_months = term_days / bank.DAYS_PER_LOAN_MONTH
    elapsed = least(
        greatest(datediff(lit(as_of), "disbursement_date") / term_days, lit(0.0)),
        lit(1.0),
    )
    principal = nan_to_null("original_amount")
    schedule = {
        "term_months": term_months,
        "elapsed": elapsed,
        "scheduled_balance": principal * greatest(1 - elapsed * speed, lit(0.0)),
        "scheduled_payment": principal / term_months * markup,
    }
    return {name: when(term_days > 0, value) for name, value in schedule.items()}

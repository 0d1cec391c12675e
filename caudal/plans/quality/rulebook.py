"""The bank's data quality rules, shared by the check, scorecard, cleansing and streaming jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from caudal import bank
from caudal.functions.credit import dpd_bucket
from caudal.functions.values import is_positive, nan_to_null
from caudal.plans.quality.rules import (
    Rule,
    in_domain,
    in_range,
    equals_expected,
    no_sentinels,
    not_null,
    ordered,
    refers_to,
    unique,
)
from caudal.plans.views import is_approved
from caudal.sources.schemas import BRANCHES, CUSTOMERS, KPIS, LOANS, TRANSACTIONS


def credit_score_in_range() -> Rule:
    """Require the credit score to be between 300 and 850, inclusive."""
    return in_range("credit_score", bank.MIN_SCORE, bank.MAX_SCORE)


def acquired_on_or_before(as_of: date) -> Rule:
    """Require the customer's acquisition date to be on or before the as-of date."""
    return ordered("acquisition_date", lit(as_of))


def no_approved_zero() -> Rule:
    """Require approved transactions to have a nonzero amount."""
    return Rule((col("amount") == 0) & is_approved())


def matures_after_disbursement() -> Rule:
    """Require a loan's maturity date to be on or after its disbursement date."""
    return ordered("disbursement_date", "maturity_date")


def balance_within_principal() -> Rule:
    """Require the balance to stay within the maximum ratio to principal, which allows for capitalized interest.

    Near the threshold, amounts are compared as decimals so that floating-point error can't affect the result.
    """
    balance = nan_to_null("outstanding_balance")
    principal = nan_to_null("original_amount")
    max_ratio = bank.MAX_BALANCE_TO_PRINCIPAL
    decimal_type = "decimal(34,18)"
    max_balance = principal * float(max_ratio)
    exceeds_as_decimal = (
        balance.try_cast(decimal_type) * max_ratio.denominator
        > principal.try_cast(decimal_type) * max_ratio.numerator
    )
    is_close = F.abs(balance - max_balance) <= 1e-9 * F.abs(max_balance)
    return Rule(coalesce(when(is_close, exceeds_as_decimal), balance > max_balance))


def interest_rate_not_null() -> Rule:
    """Require a loan's interest rate to be neither null nor NaN."""
    return not_null(nan_to_null("interest_rate"))


def bucket_matches_dpd() -> Rule:
    """Require the stored bucket to match the days past due. Negative days are covered by a separate rule."""
    return equals_expected("dpd_bucket", dpd_bucket())


def npl_ratio_in_range() -> Rule:
    """Require the non-performing loan (NPL) ratio to be between 0 and 1, inclusive."""
    return in_range("npl_ratio", 0, 1)


def disbursements_require_portfolio() -> Rule:
    """Require a country's total portfolio to be nonzero on days with new disbursements."""
    return Rule((col("total_portfolio") == 0) & is_positive("new_disbursements"))


def growth_not_sentinel() -> Rule:
    """Reject the sentinel value in year-over-year portfolio growth."""
    return no_sentinels("yoy_portfolio_growth", bank.GROWTH_PLACEHOLDER)


def transaction_rules(
    customers: DataFrame, branches: DataFrame | None = None, *, store_ids: bool = False
) -> dict[str, Rule]:
    """Return the row-level transaction rules, which work for both batch loads and streams."""
    return {
        "approved_zero": no_approved_zero(),
        "missing_date": not_null("transaction_date"),
        "unknown_customer": refers_to("customer_id", customers, store_ids=store_ids),
        **(
            {}
            if branches is None
            else {
                "unknown_branch": refers_to("branch_id", branches, store_ids=store_ids)
            }
        ),
        "negative_amount": in_range("amount", 0),
    }


def regulatory_rules(
    customers: DataFrame, country_codes: Sequence[str], as_of: date
) -> dict[str, dict[int, Rule]]:
    """Return the 21 numbered scorecard rules, grouped by table."""
    return {
        CUSTOMERS: {
            1: not_null("country_code"),
            2: acquired_on_or_before(as_of),
            3: unique("customer_id"),
            4: in_domain("segment", bank.SEGMENTS),
            5: credit_score_in_range(),
        },
        BRANCHES: {
            6: not_null("country_code"),
            7: unique("branch_id"),
            8: in_domain("branch_type", bank.BRANCH_TYPES),
        },
        TRANSACTIONS: dict(enumerate(transaction_rules(customers).values(), start=9)),
        LOANS: {
            13: in_range("days_past_due", 0),
            14: matures_after_disbursement(),
            15: balance_within_principal(),
            16: interest_rate_not_null(),
            17: bucket_matches_dpd(),
        },
        KPIS: {
            18: npl_ratio_in_range(),
            19: disbursements_require_portfolio(),
            20: growth_not_sentinel(),
            21: in_domain("country_code", country_codes),
        },
    }

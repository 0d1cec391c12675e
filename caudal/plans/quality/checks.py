"""One job per type of data quality check, each listing the failing rows. Input rows are not deduplicated first."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, concat_ws, datediff, lit, when

from caudal import bank
from caudal.functions.credit import dpd_bucket
from caudal.functions.labels import match_canonical_label
from caudal.functions.values import nan_to_null
from caudal.operators.combine import union_by_name
from caudal.plans.quality import rulebook
from caudal.plans.quality.rules import (
    Rule,
    duplicate_stats,
    in_domain,
    in_range,
    not_null,
    apply_when,
    refers_to,
    unique,
    find_violations,
)
from caudal.plans.views import get_country_codes
from caudal.sources.schemas import (
    BRANCHES,
    COUNTRIES,
    CUSTOMERS,
    KPIS,
    LOANS,
    TRANSACTIONS,
)
from caudal.sources.tables import read_table

BUSINESS_KEYS = {
    CUSTOMERS: ["customer_id"],
    BRANCHES: ["branch_id"],
    TRANSACTIONS: ["transaction_id"],
    LOANS: ["loan_id"],
    KPIS: ["country_code", "kpi_date"],
}


def _find_table_violations(
    spark: SparkSession, data_dir: str, table: str, check: Rule, **columns: Column | str
) -> DataFrame:
    """Return a table's rows that violate a rule, with ``table_name`` and the given columns or literals."""
    details = {
        name: lit(value) for name, value in {"table_name": table, **columns}.items()
    }
    violations = find_violations(read_table(spark, data_dir, table), check)
    return violations.select(
        "row_id", *[value.alias(name) for name, value in details.items()]
    )


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing countries, transaction dates, interest rates and growth figures."""
    has_prior_year = col("kpi_date") >= add_months(lit(bank.KPIS_START_DATE), 12)
    checks = [
        (CUSTOMERS, "country_code", not_null("country_code")),
        (BRANCHES, "country_code", not_null("country_code")),
        (TRANSACTIONS, "transaction_date", not_null("transaction_date")),
        (LOANS, "interest_rate", rulebook.interest_rate_not_null()),
        (
            KPIS,
            "yoy_portfolio_growth",
            apply_when(has_prior_year, not_null(nan_to_null("yoy_portfolio_growth"))),
        ),
    ]
    violations = union_by_name(
        _find_table_violations(spark, data_dir, table, rule, column_name=column)
        for table, column, rule in checks
    )
    return violations.select("table_name", "column_name", "row_id")


def check_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every row that shares its business key with another row."""

    def find_duplicates(table: str, key: Sequence[str]) -> DataFrame:
        return _find_table_violations(
            spark,
            data_dir,
            table,
            unique(*key),
            key_value=concat_ws("|", *key),
            copies=duplicate_stats(key)["count"],
            first_row_id=duplicate_stats(key)["first"],
        )

    violations = union_by_name(
        find_duplicates(table, key) for table, key in BUSINESS_KEYS.items()
    )
    return violations.select(
        "table_name", "row_id", "key_value", "copies", "first_row_id"
    )


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag out-of-range credit scores, negative amounts and days past due, and ratios outside 0 to 1."""
    checks = [
        (CUSTOMERS, "credit_score", rulebook.credit_score_in_range()),
        (TRANSACTIONS, "amount", in_range("amount", 0)),
        (LOANS, "days_past_due", in_range("days_past_due", 0)),
        (KPIS, "npl_ratio", rulebook.npl_ratio_in_range()),
    ]
    violations = union_by_name(
        _find_table_violations(
            spark,
            data_dir,
            table,
            rule,
            column_name=column,
            observed=col(column).cast("double"),
        )
        for table, column, rule in checks
    )
    return violations.select("table_name", "column_name", "row_id", "observed")


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag labels outside their allowed values, distinguishing case mismatches from unknown codes."""
    domains = [
        (CUSTOMERS, "segment", bank.SEGMENTS),
        (BRANCHES, "branch_type", bank.BRANCH_TYPES),
        (TRANSACTIONS, "transaction_type", bank.TRANSACTION_TYPES),
        (TRANSACTIONS, "channel", bank.CHANNELS),
        (
            KPIS,
            "country_code",
            get_country_codes(read_table(spark, data_dir, COUNTRIES)),
        ),
    ]

    def find_invalid_labels(
        table: str, column: str, allowed_values: Sequence[str]
    ) -> DataFrame:
        details = {
            "column_name": column,
            "observed": col(column),
            "expected": match_canonical_label(column, allowed_values),
        }
        return _find_table_violations(
            spark, data_dir, table, in_domain(column, allowed_values), **details
        )

    violation_type = when(col("expected").isNull(), "unknown").otherwise("wrong_case")
    violations = union_by_name(find_invalid_labels(*domain) for domain in domains)
    return violations.select(
        "table_name",
        "column_name",
        "row_id",
        "observed",
        violation_type.alias("kind"),
        "expected",
    )


def check_dates(
    spark: SparkSession, data_dir: str, *, as_of: date = bank.AS_OF_DATE
) -> DataFrame:
    """Flag customers acquired after the as-of date and loans that mature before they were disbursed."""
    future_acquisitions = _find_table_violations(
        spark,
        data_dir,
        CUSTOMERS,
        rulebook.acquired_on_or_before(as_of),
        rule="future_acquisition",
        observed=col("acquisition_date"),
        bound=lit(as_of),
    )
    invalid_maturities = _find_table_violations(
        spark,
        data_dir,
        LOANS,
        rulebook.matures_after_disbursement(),
        rule="maturity_before_disbursement",
        observed=col("maturity_date"),
        bound=col("disbursement_date"),
    )
    days_off = F.abs(datediff("observed", "bound")).alias("days_off")
    return union_by_name([future_acquisitions, invalid_maturities]).select(
        "table_name", "rule", "row_id", "observed", "bound", days_off
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions and loans whose customer or branch doesn't exist."""
    foreign_keys = [
        (TRANSACTIONS, "customer_id", CUSTOMERS),
        (TRANSACTIONS, "branch_id", BRANCHES),
        (LOANS, "customer_id", CUSTOMERS),
    ]

    def find_orphans(table: str, column: str, parent_table: str) -> DataFrame:
        rule = refers_to(column, read_table(spark, data_dir, parent_table))
        return _find_table_violations(
            spark, data_dir, table, rule, column_name=column, observed=col(column)
        )

    violations = union_by_name(
        find_orphans(*foreign_key) for foreign_key in foreign_keys
    )
    return violations.select("table_name", "column_name", "row_id", "observed")


def check_cross_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag approved zero amounts, inflated balances, and disbursements without a portfolio."""
    checks = [
        (TRANSACTIONS, "approved_zero", rulebook.no_approved_zero(), "amount", None),
        (
            LOANS,
            "inflated_balance",
            rulebook.balance_within_principal(),
            "outstanding_balance",
            "original_amount",
        ),
        (
            KPIS,
            "zero_portfolio",
            rulebook.disbursements_require_portfolio(),
            "total_portfolio",
            "new_disbursements",
        ),
    ]

    def find_inconsistent_rows(
        table: str, rule_name: str, rule: Rule, column: str, other_column: str | None
    ) -> DataFrame:
        details = {
            "rule": rule_name,
            "observed": col(column),
            "compared_with": col(other_column) if other_column else None,
        }
        return _find_table_violations(spark, data_dir, table, rule, **details)

    violations = union_by_name(find_inconsistent_rows(*check) for check in checks)
    return violations.select(
        "table_name", "rule", "row_id", "observed", "compared_with"
    )


def check_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loans whose stored delinquency bucket doesn't match their days past due."""
    return find_violations(
        read_table(spark, data_dir, LOANS), rulebook.bucket_matches_dpd()
    ).select(
        "row_id",
        "loan_id",
        "days_past_due",
        col("dpd_bucket").alias("observed"),
        dpd_bucket().alias("expected"),
    )


def check_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sentinel values in year-over-year portfolio growth."""
    return find_violations(
        read_table(spark, data_dir, KPIS), rulebook.growth_not_sentinel()
    ).select(
        "row_id",
        "kpi_date",
        "country_code",
        col("yoy_portfolio_growth").alias("observed"),
    )

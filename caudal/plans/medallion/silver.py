"""Silver layer: apply unambiguous corrections and quarantine rows that still fail validation, with failure reasons.

Valid rows are written under the source table's name, so any job can read the output folder in place of the raw one.
Rejected rows go to a table of the same name in the ``quarantine`` subfolder. Both are written from one materialized
validation result, so the checks run once and every row ends up in exactly one of the two tables.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from caudal import bank
from caudal.functions.credit import dpd_bucket, loan_status
from caudal.functions.labels import recode, normalize_label
from caudal.functions.values import any_of
from caudal.plans.quality import rulebook
from caudal.plans.quality.rules import (
    Rule,
    Rules,
    unique_keep_first,
    in_domain,
    in_range,
    unique_keep_last,
    not_null,
    apply_when,
    refers_to,
    required,
    with_failure_reasons,
)
from caudal.plans.views import get_country_names
from caudal.session import map_concurrently
from caudal.sources.schemas import (
    BRANCHES,
    TABLE_COLUMNS,
    COUNTRIES,
    CUSTOMERS,
    KPIS,
    LOANS,
    TRANSACTIONS,
)
from caudal.sources.storage import (
    resolve_bank_output_folder,
    materialize,
    replace_table,
)
from caudal.sources.tables import conform_to_schema, read_table, read_tables, table_path

QUARANTINE = "quarantine"


def cleanse(
    df: DataFrame, corrections: Mapping[str, Column], rules: Rules
) -> DataFrame:
    """Apply the corrections, then validate each row, adding its failure ``reasons`` and a ``kept`` flag."""
    return with_failure_reasons(df.withColumns(dict(corrections)), rules).withColumn(
        "kept", col("reasons") == ""
    )


def write_cleansed(cleansed: DataFrame, folder: str, table: str) -> DataFrame:
    """Overwrite the silver and quarantine tables, creating them even if empty, and return the rows of both."""
    validated = materialize(cleansed)
    columns = list(TABLE_COLUMNS[table])
    outputs = {
        table_path(folder, table): validated.filter("kept").select(*columns),
        table_path(f"{folder}/{QUARANTINE}", table): validated.filter(
            ~col("kept")
        ).select(*columns, "reasons"),
    }
    map_concurrently(
        cleansed.sparkSession, lambda path: replace_table(outputs[path], path), outputs
    )
    return validated


def read_cleansed(
    spark: SparkSession, folder: str, table: str
) -> tuple[DataFrame, DataFrame]:
    """Return the silver table, which has only the input columns, and the quarantine table, which adds ``reasons``."""
    return read_table(spark, folder, table), spark.read.parquet(
        table_path(f"{folder}/{QUARANTINE}", table)
    )


def _required_in_domain(column: str, allowed_values: Sequence[str]) -> Rule:
    return required(column, in_domain(column, allowed_values))


def _repair_country_code(country_names: Mapping[str, str]) -> Column:
    """Normalize the country code, falling back to a lookup by country name. Codes embedded in IDs are not trusted."""
    normalized_code = normalize_label("country_code", country_names)
    code_from_name = recode(
        "country_name",
        {name: code for code, name in country_names.items()},
        default=normalized_code,
    )
    return when(normalized_code.isin(*country_names), normalized_code).otherwise(
        code_from_name
    )


def cleanse_customers(
    customers: DataFrame, countries: DataFrame, as_of: date = bank.AS_OF_DATE
) -> DataFrame:
    """Of customers that share an id the first stays, as in the customer master."""
    country_names = get_country_names(countries)
    corrections = {
        "segment": normalize_label("segment", bank.SEGMENTS),
        "country_code": _repair_country_code(country_names),
    }
    rules = {
        "missing_id": not_null("customer_id"),
        "duplicate_id": unique_keep_first("customer_id"),
        "bad_country": _required_in_domain("country_code", list(country_names)),
        "bad_segment": _required_in_domain("segment", bank.SEGMENTS),
        "bad_score": rulebook.credit_score_in_range(),
        "future_date": rulebook.acquired_on_or_before(as_of),
    }
    return cleanse(
        conform_to_schema(customers, TABLE_COLUMNS[CUSTOMERS]), corrections, rules
    )


def cleanse_branches(branches: DataFrame, countries: DataFrame) -> DataFrame:
    """Normalize and validate branches, keeping the first row per ID."""
    country_names = get_country_names(countries)
    corrections = {
        "branch_type": normalize_label("branch_type", bank.BRANCH_TYPES),
        "country_code": _repair_country_code(country_names),
    }
    rules = {
        "duplicate_id": unique_keep_first("branch_id"),
        "bad_country": _required_in_domain("country_code", list(country_names)),
        "bad_type": _required_in_domain("branch_type", bank.BRANCH_TYPES),
    }
    return cleanse(
        conform_to_schema(branches, TABLE_COLUMNS[BRANCHES]), corrections, rules
    )


def cleanse_transactions(
    transactions: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Normalize and validate transactions, keeping the last row per ID.

    Foreign keys are checked against the raw dimension tables.
    """
    label_domains = {
        "status": bank.TRANSACTION_STATUSES,
        "channel": bank.CHANNELS,
        "transaction_type": bank.TRANSACTION_TYPES,
    }
    rules = {
        "superseded": unique_keep_last("transaction_id"),
        "missing_date": not_null("transaction_date"),
        "unknown_customer": required(
            "customer_id", refers_to("customer_id", customers)
        ),
        "unknown_branch": required("branch_id", refers_to("branch_id", branches)),
        "bad_amount": required("amount", in_range("amount", 0)),
        "approved_zero": rulebook.no_approved_zero(),
        "bad_label": Rule(
            any_of(
                _required_in_domain(column, domain).fails
                for column, domain in label_domains.items()
            )
        ),
    }
    corrections = {
        column: normalize_label(column, domain)
        for column, domain in label_domains.items()
    }
    return cleanse(
        conform_to_schema(transactions, TABLE_COLUMNS[TRANSACTIONS]), corrections, rules
    )


def cleanse_loans(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Recompute bucket and status from days past due and validate loans. ``reclassified`` flags changed rows."""
    matches_stored = dpd_bucket().eqNullSafe(
        col("dpd_bucket")
    ) & loan_status().eqNullSafe(col("status"))
    corrections = {
        "dpd_bucket": dpd_bucket(),
        "status": loan_status(),
        "reclassified": ~matches_stored,
    }
    rules = {
        "unknown_customer": required(
            "customer_id", refers_to("customer_id", customers)
        ),
        "bad_days": required("days_past_due", in_range("days_past_due", 0)),
        "bad_maturity": rulebook.matures_after_disbursement(),
        "inflated_balance": rulebook.balance_within_principal(),
        "missing_rate": rulebook.interest_rate_not_null(),
    }
    return cleanse(conform_to_schema(loans, TABLE_COLUMNS[LOANS]), corrections, rules)


def cleanse_kpis(kpis: DataFrame, countries: DataFrame) -> DataFrame:
    """Normalize and validate KPIs, keeping the last report per country and day."""
    country_names = get_country_names(countries)
    corrections = {
        "country_code": _repair_country_code(country_names),
        "yoy_portfolio_growth": when(
            ~rulebook.growth_not_sentinel().fails, col("yoy_portfolio_growth")
        ),
    }
    rules = {
        "bad_country": _required_in_domain("country_code", list(country_names)),
        "superseded": apply_when(
            col("country_code").isin(*country_names),
            unique_keep_last("country_code", "kpi_date"),
        ),
        "bad_ratio": rulebook.npl_ratio_in_range(),
        "zero_portfolio": rulebook.disbursements_require_portfolio(),
    }
    return cleanse(conform_to_schema(kpis, TABLE_COLUMNS[KPIS]), corrections, rules)


def silver_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = bank.AS_OF_DATE,
) -> DataFrame:
    """Cleanse customers: normalize labels and country codes, quarantine duplicates and invalid values."""
    cleansed = cleanse_customers(
        *read_tables(spark, data_dir, CUSTOMERS, COUNTRIES), as_of
    )
    return write_cleansed(
        cleansed, resolve_bank_output_folder(spark, out_dir, data_dir), CUSTOMERS
    ).select(
        "row_id",
        "customer_id",
        "segment",
        "country_code",
        "credit_score",
        "acquisition_date",
        "kept",
        "reasons",
    )


def silver_branches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cleanse branches: normalize labels and country codes, quarantine duplicates."""
    cleansed = cleanse_branches(*read_tables(spark, data_dir, BRANCHES, COUNTRIES))
    return write_cleansed(
        cleansed, resolve_bank_output_folder(spark, out_dir, data_dir), BRANCHES
    ).select("row_id", "branch_id", "branch_type", "country_code", "kept", "reasons")


def silver_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cleanse transactions: normalize labels, quarantine superseded rows, orphan records and invalid dates or amounts."""
    cleansed = cleanse_transactions(
        *read_tables(spark, data_dir, TRANSACTIONS, CUSTOMERS, BRANCHES)
    )
    return write_cleansed(
        cleansed, resolve_bank_output_folder(spark, out_dir, data_dir), TRANSACTIONS
    ).select(
        "row_id",
        "transaction_id",
        "customer_id",
        "branch_id",
        "transaction_date",
        "amount",
        "transaction_type",
        "channel",
        "status",
        "kept",
        "reasons",
    )


def silver_loans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cleanse loans: reclassify by days past due, quarantine invalid loans."""
    cleansed = cleanse_loans(*read_tables(spark, data_dir, LOANS, CUSTOMERS))
    return write_cleansed(
        cleansed, resolve_bank_output_folder(spark, out_dir, data_dir), LOANS
    ).select(
        "loan_id",
        "days_past_due",
        "dpd_bucket",
        "status",
        "reclassified",
        "kept",
        "reasons",
    )


def silver_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cleanse daily KPIs: normalize country codes, null out sentinel values, quarantine superseded or invalid rows."""
    cleansed = cleanse_kpis(*read_tables(spark, data_dir, KPIS, COUNTRIES))
    return write_cleansed(
        cleansed, resolve_bank_output_folder(spark, out_dir, data_dir), KPIS
    ).select(
        "row_id",
        "kpi_date",
        "country_code",
        "total_portfolio",
        "npl_ratio",
        "yoy_portfolio_growth",
        "kept",
        "reasons",
    )

"""Row-level security: which countries each principal can access on a given day. Access is denied by default."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    explode,
    lit,
    when,
)

from caudal import bank
from caudal.operators.bounded import collect_distinct_values
from caudal.operators.combine import lookup
from caudal.plans.views import with_customer_columns
from caudal.sources.schemas import CUSTOMERS, GRANTS, LOANS, TRANSACTIONS
from caudal.sources.storage import materialize, resolve_output_folder, replace_table
from caudal.sources.tables import read_tables

ALL_COUNTRIES = "*"
UNMASKING_ROLE = "auditor"


def is_grant_active(day: date) -> Column:
    """Return whether a grant is active on ``day``. Both ``valid_from`` and ``valid_to`` are inclusive."""
    return (col("valid_from") <= day) & (
        col("valid_to").isNull() | (col("valid_to") >= day)
    )


def scopes_for_country(country_column: str) -> Column:
    """Return the grant scopes that cover a row: its own country code and the wildcard."""
    return array_distinct(array(country_column, lit(ALL_COUNTRIES)))


def filter_visible_rows(
    df: DataFrame, grants_df: DataFrame, principal: str, day: date
) -> DataFrame:
    """Return the rows whose ``country_code`` the principal can access. Null countries require a wildcard grant.

    Grants are applied as a plain predicate, so overlapping grants can't duplicate rows and Spark can push it down.
    """
    active_grants_df = grants_df.filter(
        is_grant_active(day) & (col("principal") == principal)
    )
    allowed_codes = collect_distinct_values(active_grants_df, "country_code")
    return (
        df
        if ALL_COUNTRIES in allowed_codes
        else df.filter(col("country_code").isin(allowed_codes))
    )


def resolve_entitlements(df: DataFrame, grants_df: DataFrame, day: date) -> DataFrame:
    """Return one row per ``country_code`` in ``df`` and authorized ``principal``, with an ``unmasked`` flag."""
    scopes_df = (
        df.select("country_code")
        .distinct()
        .withColumn("scope", explode(scopes_for_country("country_code")))
    )
    return (
        scopes_df.join(
            grants_df.filter(is_grant_active(day)).withColumnRenamed(
                "country_code", "scope"
            ),
            "scope",
        )
        .groupBy("country_code", "principal")
        .agg(bool_or(col("role_name") == UNMASKING_ROLE).alias("unmasked"))
    )


def loan_extracts(
    loans_df: DataFrame, customers_df: DataFrame, grants_df: DataFrame, day: date
) -> DataFrame:
    """Return one row per loan and authorized principal. Only that country's auditors see the borrower's id and name."""
    entitlements_df = materialize(resolve_entitlements(loans_df, grants_df, day))
    enriched_df = with_customer_columns(loans_df, customers_df, "customer_name")
    return lookup(
        enriched_df, entitlements_df, ["country_code"], "inner", nulls_match=True
    ).select(
        "principal",
        "loan_id",
        "country_code",
        "outstanding_balance",
        "days_past_due",
        "unmasked",
        *[
            when(col("unmasked"), col(name)).alias(name)
            for name in ("customer_id", "customer_name")
        ],
    )


def row_filtering(
    spark: SparkSession,
    data_dir: str,
    *,
    principal: str = "riesgo_regional",
    day: date = bank.AS_OF_DATE,
) -> DataFrame:
    """Return the transactions of customers in the countries that a principal can access."""
    transactions_df, customers_df, grants_df = read_tables(
        spark, data_dir, TRANSACTIONS, CUSTOMERS, GRANTS
    )
    return filter_visible_rows(
        with_customer_columns(transactions_df, customers_df, "country_code"),
        grants_df,
        principal,
        day,
    ).select(
        "row_id",
        "transaction_id",
        "customer_id",
        "transaction_date",
        "amount",
        "status",
        "country_code",
    )


def secure_loan_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: date = bank.AS_OF_DATE,
) -> DataFrame:
    """Write one partition per principal with only the loans and columns they can access, and log the row counts.

    All extracts are overwritten together, so none remains for a principal whose grants have expired. Log
    entries for other days are preserved.
    """
    folder = resolve_output_folder(spark, out_dir)
    extracts_df = loan_extracts(
        *read_tables(spark, data_dir, LOANS, CUSTOMERS, GRANTS), day
    )
    # Empty partition values are read back as null. Principals are never null, so restore the empty string.
    written_df = replace_table(
        extracts_df, f"{folder}/loan_extracts", ["principal"]
    ).fillna({"principal": ""})
    counts_df = written_df.groupBy("principal").agg(count("*").alias("row_count"))
    replace_table(counts_df, f"{folder}/loan_extract_log/day={day.isoformat()}")
    return written_df

"""Shared filters and deduplicated views that define which raw rows are valid for all jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from caudal import bank
from caudal.operators.bounded import collect_distinct_values
from caudal.operators.combine import lookup
from caudal.operators.versions import first_per_key, latest_per_key

MAX_COUNTRIES = 1_000


def is_approved() -> Column:
    """Return whether the transaction was approved, using an exact status match."""
    return col("status") == bank.APPROVED


def is_rejected() -> Column:
    """Return whether the transaction was rejected, using an exact status match."""
    return col("status") == bank.REJECTED


def get_country_names(countries: DataFrame) -> dict[str, str]:
    """Return a mapping of country code to name for the countries the bank operates in."""
    return dict(
        collect_distinct_values(
            countries, struct("country_code", "country_name"), MAX_COUNTRIES
        )
    )


def get_country_codes(countries: DataFrame) -> list[str]:
    """Return the codes of the countries the bank operates in."""
    return list(get_country_names(countries))


def customer_master(customers: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``customer_id`` and ``columns`` from each customer's first row, dropping null IDs and later duplicates."""
    customers_with_id = customers.filter(col("customer_id").isNotNull())
    return first_per_key(customers_with_id, ["customer_id"]).select(
        "customer_id", *columns
    )


def branch_master(branches: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``branch_id`` and ``columns`` from each branch's first row."""
    return first_per_key(branches, ["branch_id"]).select("branch_id", *columns)


def with_customer_columns(
    facts: DataFrame, customers: DataFrame, *columns: Column | str, how: str = "left"
) -> DataFrame:
    """Add columns of the customer master to facts, which duplicate customers can therefore not multiply."""
    return lookup(facts, customer_master(customers, *columns), ["customer_id"], how)


def current_transactions(transactions: DataFrame) -> DataFrame:
    """Return the latest version of each transaction."""
    return latest_per_key(transactions, ["transaction_id"])


def deduplicate_ledger(ledger: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``entry_id`` and ``columns`` once per ledger entry. Rows that share an ID are exact duplicates."""
    return ledger.select("entry_id", *columns).distinct()


def latest_reported_kpis(kpis: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the latest KPI record per country and date, limited to the countries in ``countries``."""
    matched_kpis = lookup(
        kpis, countries.select("country_code"), ["country_code"], "left_semi"
    )
    return latest_per_key(matched_kpis, ["country_code", "kpi_date"])

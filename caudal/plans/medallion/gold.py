"""Gold layer: daily KPIs per country, computed from the fact tables rather than the reported values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, stack, when

from caudal import bank
from caudal.functions.dates import date_sequence
from caudal.functions.money import to_cents, from_cents
from caudal.functions.values import is_positive
from caudal.plans.views import (
    current_transactions,
    customer_master,
    is_approved,
    with_customer_columns,
)
from caudal.sources.schemas import COUNTRIES, CUSTOMERS, LOANS, TRANSACTIONS
from caudal.sources.storage import resolve_output_folder, replace_table
from caudal.sources.tables import read_tables

_DAILY_KEY = ["country_code", "kpi_date"]


def _daily_loan_totals(loans: DataFrame, first_day: date) -> DataFrame:
    """Aggregate portfolio changes and disbursements by country and day.

    Each loan produces two events, disbursement and maturity, rather than one row per day. Events before
    ``first_day`` are rolled into its opening balance.
    """
    principal = to_cents("original_amount")
    events = loans.filter(col("maturity_date") > col("disbursement_date")).select(
        "country_code",
        stack(
            lit(2),
            "disbursement_date",
            principal,
            principal,
            "maturity_date",
            -principal,
            lit(None),
        ).alias("day", "change", "disbursed"),
    )
    return events.groupBy(
        "country_code", greatest("day", lit(first_day)).alias("kpi_date")
    ).agg(
        F.sum("change").alias("portfolio_change"),
        F.sum(when(col("day") >= first_day, col("disbursed"))).alias("disbursed"),
    )


def _daily_activity(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    is_collection = (col("transaction_type") == bank.PAYMENT) & is_positive("amount")
    customer_days = (
        current_transactions(transactions)
        .filter(is_approved())
        .groupBy("customer_id", col("transaction_date").alias("kpi_date"))
        .agg(F.sum(when(is_collection, to_cents("amount"))).alias("collected"))
    )
    return (
        with_customer_columns(customer_days, customers, "country_code")
        .groupBy(*_DAILY_KEY)
        .agg(
            F.sum("collected").alias("collected"), count("*").alias("active_customers")
        )
    )


def compute_daily_kpis(
    loans: DataFrame,
    transactions: DataFrame,
    customers: DataFrame,
    countries: DataFrame,
    first_day: date = bank.KPIS_START_DATE,
    last_day: date = bank.AS_OF_DATE,
) -> DataFrame:
    """Return one row of KPIs per day for each country in ``countries``, filling missing activity with 0.

    The portfolio is the principal of loans that have been disbursed and have not yet matured.
    """
    acquisitions = (
        customer_master(
            customers, "country_code", col("acquisition_date").alias("kpi_date")
        )
        .groupBy(*_DAILY_KEY)
        .agg(count("*").alias("new_customers"))
    )
    daily_metrics = (
        countries.select(
            "country_code",
            explode(date_sequence(first_day, last_day)).alias("kpi_date"),
        )
        .join(_daily_loan_totals(loans, first_day), _DAILY_KEY, "left")
        .join(_daily_activity(transactions, customers), _DAILY_KEY, "left")
        .join(acquisitions, _DAILY_KEY, "left")
        .fillna(0)
    )
    portfolio = F.sum("portfolio_change").over(
        Window.partitionBy("country_code").orderBy("kpi_date")
    )
    return daily_metrics.select(
        *_DAILY_KEY,
        from_cents(portfolio).alias("total_portfolio"),
        from_cents("disbursed").alias("new_disbursements"),
        from_cents("collected").alias("collections"),
        "active_customers",
        "new_customers",
    )


def gold_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_day: date = bank.KPIS_START_DATE,
    last_day: date = bank.AS_OF_DATE,
) -> DataFrame:
    """Compute daily KPIs per country and overwrite the gold table."""
    tables = read_tables(spark, data_dir, LOANS, TRANSACTIONS, CUSTOMERS, COUNTRIES)
    path = f"{resolve_output_folder(spark, out_dir)}/gold_daily_kpis"
    return replace_table(compute_daily_kpis(*tables, first_day, last_day), path)

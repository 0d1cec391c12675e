"""Build silver from the five raw tables and compute regulatory metrics per country."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, max_by, try_divide, when

from caudal import bank
from caudal.functions.values import sum_or_zero
from caudal.operators.bounded import collect_distinct_values
from caudal.operators.combine import lookup, union_by_name
from caudal.plans.medallion import silver
from caudal.plans.medallion.publish import IncompleteLoadError, count_table_rows
from caudal.plans.views import get_country_codes, is_approved
from caudal.session import map_concurrently
from caudal.sources.schemas import (
    BRANCHES,
    COUNTRIES,
    CUSTOMERS,
    KPIS,
    LOANS,
    TRANSACTIONS,
)
from caudal.sources.storage import resolve_bank_output_folder, replace_table
from caudal.sources.tables import read_bank_tables, read_table, table_path


def build_silver(
    spark: SparkSession, data_dir: str, folder: str, as_of: date = bank.AS_OF_DATE
) -> None:
    """Write the cleansed tables to ``folder``, usable as a ``data_dir``, and reconcile row counts with the input."""
    raw = read_bank_tables(spark, data_dir)
    countries = replace_table(
        read_table(spark, data_dir, COUNTRIES), table_path(folder, COUNTRIES)
    )
    cleansed = {
        CUSTOMERS: silver.cleanse_customers(raw[CUSTOMERS], countries, as_of),
        BRANCHES: silver.cleanse_branches(raw[BRANCHES], countries),
        TRANSACTIONS: silver.cleanse_transactions(
            raw[TRANSACTIONS], raw[CUSTOMERS], raw[BRANCHES]
        ),
        LOANS: silver.cleanse_loans(raw[LOANS], raw[CUSTOMERS]),
        KPIS: silver.cleanse_kpis(raw[KPIS], countries),
    }
    map_concurrently(
        spark,
        lambda table: silver.write_cleansed(cleansed[table], folder, table),
        cleansed,
    )
    written = {
        table: union_by_name(silver.read_cleansed(spark, folder, table))
        for table in raw
    }
    if incomplete_tables := collect_distinct_values(
        count_table_rows(raw).exceptAll(count_table_rows(written)), "table_name"
    ):
        raise IncompleteLoadError(
            f"silver and quarantine don't add up to the input in {', '.join(incomplete_tables)}"
        )


def compute_country_metrics(
    spark: SparkSession, silver_dir: str, as_of: date = bank.AS_OF_DATE
) -> DataFrame:
    """Compute counts, volume and risk ratios per country, grouping unmatched rows under a null country code.

    A transaction is attributed to its customer's country if that customer is in silver.
    """
    tables = read_bank_tables(spark, silver_dir)
    country_codes = get_country_codes(read_table(spark, silver_dir, COUNTRIES))
    country_code = col("country_code")
    balance = col("outstanding_balance")
    customer_totals = (
        tables[TRANSACTIONS]
        .groupBy("customer_id")
        .agg(
            count("*").alias("transactions"),
            F.sum(when(is_approved(), col("amount"))).alias("approved"),
        )
    )
    metric_inputs = [
        spark.range(1).select(
            explode(lit([*country_codes, None]).cast("array<string>")).alias(
                "country_code"
            )
        ),
        tables[CUSTOMERS].select(country_code, lit(1).alias("customers")),
        tables[BRANCHES].select(country_code, lit(1).alias("branches")),
        lookup(
            customer_totals,
            tables[CUSTOMERS].select("customer_id", country_code),
            ["customer_id"],
        ),
        tables[LOANS].select(
            country_code, lit(1).alias("loans"), balance, "days_past_due"
        ),
        tables[KPIS]
        .filter(col("kpi_date") <= as_of)
        .select(country_code, "kpi_date", "npl_ratio"),
    ]

    def past_due_ratio(threshold_days: int) -> Column:
        return try_divide(
            sum_or_zero(when(col("days_past_due") > threshold_days, balance)),
            sum_or_zero(balance),
        )

    return (
        union_by_name(metric_inputs)
        .groupBy(
            when(country_code.isin(country_codes), country_code).alias("country_code")
        )
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("customers", "branches", "transactions", "loans")
            ],
            sum_or_zero("approved").alias("approved_amount"),
            sum_or_zero(balance).alias("balance"),
            past_due_ratio(bank.NPL_DAYS).alias("npl_ratio"),
            past_due_ratio(bank.DELINQUENCY_DAYS).alias("mora_ratio"),
            F.max("kpi_date").alias("reported_date"),
            max_by("npl_ratio", "kpi_date").alias("reported_npl_ratio"),
        )
    )


def silver_to_gold_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = bank.AS_OF_DATE,
) -> DataFrame:
    """Cleanse the five bank tables and compute regulatory metrics per country using only silver data."""
    folder = resolve_bank_output_folder(spark, out_dir, data_dir)
    build_silver(spark, data_dir, folder, as_of)
    return replace_table(
        compute_country_metrics(spark, folder, as_of), f"{folder}/gold_country_figures"
    )

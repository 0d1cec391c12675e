"""Point-in-time enrichment of transactions with their country's reported KPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff

from caudal.operators.asof import asof_join
from caudal.plans.medallion.silver import cleanse_kpis
from caudal.plans.views import with_customer_columns
from caudal.sources.schemas import COUNTRIES, CUSTOMERS, KPIS, TRANSACTIONS
from caudal.sources.storage import materialize
from caudal.sources.tables import read_tables


def with_reported_kpis(
    facts: DataFrame, date_column: str, kpis: DataFrame, countries: DataFrame
) -> DataFrame:
    """Add the latest cleansed KPI report for each row's ``country_code`` as of ``date_column``, and its ``age_days``.

    Only reports on or before that date are joined, so the result can be used for training without data leakage.
    """
    valid_kpis = cleanse_kpis(kpis, countries).filter("kept")
    reports = materialize(
        valid_kpis.select("country_code", "kpi_date", "total_portfolio", "npl_ratio")
    )
    joined = asof_join(facts, reports, ["country_code"], date_column, "kpi_date")
    return joined.withColumn("age_days", datediff(date_column, "kpi_date"))


def transactions_asof_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with its country's latest portfolio KPIs as of the transaction date, and their age."""
    transactions, customers, kpis, countries = read_tables(
        spark, data_dir, TRANSACTIONS, CUSTOMERS, KPIS, COUNTRIES
    )
    with_country = with_customer_columns(transactions, customers, "country_code")
    facts = materialize(
        with_country.select(
            "row_id", "transaction_id", "transaction_date", "country_code"
        )
    )
    return with_reported_kpis(facts, "transaction_date", kpis, countries)

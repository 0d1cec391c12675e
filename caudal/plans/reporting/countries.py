"""Country-level reports, built from the bank tables and from each country's reported KPIs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    lit,
    max_by,
    month,
    try_divide,
    year,
)

from caudal.functions.dates import month_start, seasonal_trend
from caudal.functions.values import is_positive, nan_to_null, sum_or_zero
from caudal.operators.combine import lookup, union_by_name
from caudal.plans.views import latest_reported_kpis
from caudal.sources.schemas import BRANCHES, COUNTRIES, CUSTOMERS, KPIS, LOANS
from caudal.sources.tables import read_tables

_FLOW_COLUMNS = ("new_disbursements", "collections", "provision_expense")


def summarize_by_country(
    customers: DataFrame, branches: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return row counts and portfolio balance per raw country code, plus a grand total.

    ``is_total`` distinguishes the grand total from the row for null country codes.
    """
    table_totals = union_by_name(
        [
            customers.groupBy("country_code").agg(count("*").alias("customers")),
            branches.groupBy("country_code").agg(count("*").alias("branches")),
            loans.groupBy("country_code").agg(
                count("*").alias("loans"),
                F.sum(nan_to_null("outstanding_balance")).alias("portfolio"),
            ),
        ]
    )
    measures = [
        sum_or_zero(name).alias(name)
        for name in ("customers", "branches", "loans", "portfolio")
    ]
    return union_by_name(
        [
            table_totals.groupBy("country_code")
            .agg(*measures)
            .select(lit(False).alias("is_total"), "*"),
            table_totals.agg(lit(True).alias("is_total"), *measures),
        ]
    )


def compute_year_over_year(daily_kpis: DataFrame) -> DataFrame:
    """Compare each day's portfolio with the same calendar day a year earlier, with no fallback to nearby dates."""
    current = daily_kpis.select(
        "country_code",
        "kpi_date",
        nan_to_null("total_portfolio").alias("total_portfolio"),
    )
    prior = current.toDF("country_code", "prior_date", "prior_portfolio")
    joined = current.withColumn("prior_date", add_months("kpi_date", -12)).join(
        prior, ["country_code", "prior_date"], "left"
    )
    growth = try_divide("total_portfolio", "prior_portfolio") - 1
    return joined.select(*current.columns, "prior_portfolio", growth.alias("growth"))


def compute_monthly_kpis(daily_kpis: DataFrame) -> DataFrame:
    """Aggregate valid daily KPIs per country and month: closing portfolio, summed flows and weighted NPL ratio."""
    monthly = (
        daily_kpis.filter(
            is_positive("total_portfolio") & col("npl_ratio").between(0, 1)
        )
        .groupBy("country_code", month_start("kpi_date").alias("month_start"))
        .agg(
            count("*").alias("days_reported"),
            max_by("total_portfolio", "kpi_date").alias("closing_portfolio"),
            *[sum_or_zero(nan_to_null(flow)).alias(flow) for flow in _FLOW_COLUMNS],
            (
                F.sum(col("npl_ratio") * col("total_portfolio"))
                / F.sum("total_portfolio")
            ).alias("npl_ratio"),
        )
    )
    month_index = year("month_start") * 12 + month("month_start")
    previous_month_window = (
        Window.partitionBy("country_code").orderBy(month_index).rangeBetween(-1, -1)
    )
    return monthly.withColumn(
        "previous_npl_ratio", F.max("npl_ratio").over(previous_month_window)
    )


def compute_plan_attainment(kpis: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the planned portfolio and the actual-to-plan ratio for each reported row."""
    base_portfolios = countries.select(
        "country_code", nan_to_null("base_portfolio").alias("base_portfolio")
    )
    planned = seasonal_trend(col("base_portfolio"), "kpi_date")
    return lookup(kpis, base_portfolios, ["country_code"]).select(
        "row_id",
        "country_code",
        "kpi_date",
        planned.alias("planned_portfolio"),
        try_divide(nan_to_null("total_portfolio"), planned).alias("attainment"),
    )


def country_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customers, branches, loans and portfolio per country, with a grand total."""
    return summarize_by_country(
        *read_tables(spark, data_dir, CUSTOMERS, BRANCHES, LOANS)
    )


def portfolio_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily year-over-year growth of the reported portfolio per country."""
    return compute_year_over_year(
        latest_reported_kpis(*read_tables(spark, data_dir, KPIS, COUNTRIES))
    )


def kpi_monthly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily KPIs to months, using closing values for stocks, sums for flows and weighted means for ratios."""
    return compute_monthly_kpis(
        latest_reported_kpis(*read_tables(spark, data_dir, KPIS, COUNTRIES))
    )


def trend_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reported portfolio with a plan based on linear growth and monthly seasonality."""
    return compute_plan_attainment(*read_tables(spark, data_dir, KPIS, COUNTRIES))

"""Synthetic daily KPIs. Values follow the portfolio trend with added noise and are not aggregated from other tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, floor, greatest, lit, when, year

from caudal import bank
from caudal.functions.dates import days_in_period, seasonal_factor, seasonal_trend
from caudal.functions.draws import DEFAULT_SEED, RandomColumnGenerator, fast_round
from caudal.plans.synthesis import profile
from caudal.plans.synthesis.spine import build_spine
from caudal.sources.schemas import COUNTRIES
from caudal.sources.tables import read_table


def draw_daily_kpis(
    countries: DataFrame,
    seed: int,
    start_date: date = bank.KPIS_START_DATE,
    end_date: date = bank.AS_OF_DATE,
) -> DataFrame:
    """Generate one KPI row per country and day. Year-over-year growth is null in the first calendar year."""
    rng = RandomColumnGenerator(seed, "kpis", "country_code", "kpi_date")
    trend = seasonal_trend(col("base_portfolio"), "kpi_date", start_date)
    npl_ratio = greatest(
        rng.normal("npl", col("npl_base"), profile.NPL_NOISE),
        lit(profile.MIN_NPL_RATIO),
    )
    base_kpis = (
        build_spine(countries, lit(days_in_period(start_date, end_date)))
        .withColumn(
            "kpi_date", date_add(lit(start_date), (col("local_no") - 1).cast("int"))
        )
        .withColumn(
            "total_portfolio",
            fast_round(trend * rng.normal("level", 1.0, profile.PORTFOLIO_NOISE), 2),
        )
        .withColumn("npl_ratio", fast_round(npl_ratio, 4))
    )

    portfolio = col("total_portfolio")
    disbursements = (
        portfolio
        * rng.uniform("disbursed", *profile.DISBURSED_SHARE)
        * seasonal_factor("kpi_date")
    )
    collections = portfolio * rng.uniform("collected", *profile.COLLECTED_SHARE)
    provisions = (
        portfolio
        * col("npl_ratio")
        * rng.uniform("provisioned", *profile.PROVISIONED_SHARE)
    )
    yoy_growth = fast_round(
        rng.normal("growth", bank.YEARLY_GROWTH, profile.GROWTH_NOISE), 4
    )
    return base_kpis.select(
        "row_id",
        "kpi_date",
        "country_code",
        "country_name",
        "total_portfolio",
        "npl_ratio",
        fast_round(disbursements, 2).alias("new_disbursements"),
        fast_round(collections, 2).alias("collections"),
        fast_round(provisions, 2).alias("provision_expense"),
        floor(col("customers") * rng.uniform("active", *profile.ACTIVE_SHARE)).alias(
            "active_customers"
        ),
        rng.integer("new", *profile.NEW_CUSTOMERS).alias("new_customers"),
        when(year("kpi_date") > start_date.year, yoy_growth).alias(
            "yoy_portfolio_growth"
        ),
    )


def generate_daily_kpis(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate daily portfolio KPIs per country, with growth, seasonality and noise."""
    return draw_daily_kpis(read_table(spark, data_dir, COUNTRIES), seed).drop("row_id")

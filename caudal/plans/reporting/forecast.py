"""Portfolio forecasts based on each country's trend and seasonality."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, element_at, exp, explode, lit, month

from caudal import bank
from caudal.functions.dates import date_sequence
from caudal.functions.values import is_positive
from caudal.plans.views import latest_reported_kpis
from caudal.sources.schemas import COUNTRIES, KPIS
from caudal.sources.tables import read_tables

TRAINING_END_DATE = date(2025, 12, 31)
# Weak ridge penalty on growth and seasonality. It only matters when the history is too short to determine them.
SHRINKAGE = 0.1
# Days whose absolute residual exceeds this multiple of the median are downweighted, so outliers can't skew the fit.
OUTLIER_THRESHOLD = 3.0
REWEIGHTING_ITERATIONS = 5


def fit_seasonal_models(history: DataFrame) -> DataFrame:
    """Fit a robust regression per country: log(``actual``) = ``level`` + ``growth`` * ``years`` + ``seasons[month]``.

    Each country has one row per day, so the size of each group is bounded by the date range.
    """

    def fit_country(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("years")
        design = np.column_stack(
            [np.ones(len(pdf)), pdf["years"], np.eye(12)[pdf["month"] - 1]]
        )
        target = np.log(pdf["actual"].to_numpy())
        penalty = np.diag([0.0, *[SHRINKAGE] * 13])
        weights = np.ones(len(pdf))
        for _ in range(REWEIGHTING_ITERATIONS):
            weighted_design = design.T * weights
            coefs = np.linalg.solve(
                weighted_design @ design + penalty, weighted_design @ target
            )
            abs_residuals = np.abs(target - design @ coefs) + 1e-9
            weights = np.minimum(
                1.0, OUTLIER_THRESHOLD * np.median(abs_residuals) / abs_residuals
            )
        return (
            pdf[["country_code"]]
            .head(1)
            .assign(level=coefs[0], growth=coefs[1], seasons=[coefs[2:]])
        )

    schema = "country_code string, level double, growth double, seasons array<double>"
    return (
        history.select("country_code", "years", "month", "actual")
        .groupBy("country_code")
        .applyInPandas(fit_country, schema)
    )


def build_forecast(
    daily_kpis: DataFrame, countries: DataFrame, trained_through: date, last_day: date
) -> DataFrame:
    """Return the out-of-sample ``forecast`` and the ``actual`` per country for each day after ``trained_through``."""
    features = {
        "years": datediff("kpi_date", lit(trained_through)) / 365,
        "month": month("kpi_date"),
    }
    actuals = daily_kpis.where(is_positive("total_portfolio")).select(
        "country_code", "kpi_date", col("total_portfolio").alias("actual")
    )
    history = actuals.where(
        (col("kpi_date") <= trained_through) & (col("actual") < float("inf"))
    )
    horizon = explode(
        date_sequence(trained_through + timedelta(days=1), last_day)
    ).alias("kpi_date")
    predicted = exp(
        col("level")
        + col("growth") * features["years"]
        + element_at("seasons", features["month"])
    )
    return (
        countries.select("country_code", horizon)
        .join(
            fit_seasonal_models(history.withColumns(features)), "country_code", "left"
        )
        .join(actuals, ["country_code", "kpi_date"], "left")
        .select("country_code", "kpi_date", predicted.alias("forecast"), "actual")
    )


def portfolio_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    trained_through: date = TRAINING_END_DATE,
    last_day: date = bank.AS_OF_DATE
) -> DataFrame:
    """Forecast each country's portfolio four months ahead, alongside the reported actuals."""
    kpis, countries = read_tables(spark, data_dir, KPIS, COUNTRIES)
    return build_forecast(
        latest_reported_kpis(kpis, countries), countries, trained_through, last_day
    )

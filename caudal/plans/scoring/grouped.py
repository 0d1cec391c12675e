"""Fit one model per country and segment.

Groups are few and can be heavily skewed, so a group's loans are never collected into a single task.
Spark first aggregates them to sufficient statistics, which determine the fit exactly.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_r2, regr_slope, when
from pyspark.sql.types import StructType

from caudal.functions.credit import has_valid_dpd, is_default
from caudal.plans.scoring.features import join_valid_credit_scores
from caudal.plans.scoring.monitoring import count_outcomes_by_score
from caudal.sources.schemas import CUSTOMERS, LOANS
from caudal.sources.tables import read_tables

GROUP_COLUMNS = ("country_code", "segment")
SCORE_CENTRE = 600
SCORE_SCALE = 100
MAX_NEWTON_ITERATIONS = 200


def fit_linear_regressions(
    df: DataFrame, by: Sequence[str], x: str, y: str
) -> DataFrame:
    """Fit a least-squares regression of ``y`` on ``x`` per group; the estimates are null where ``x`` is constant."""
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    return df.groupBy(*by).agg(
        count("*").alias("loans"),
        when(x_varies & y_varies, regr_slope(y, x)).when(x_varies, 0.0).alias("slope"),
        when(x_varies & y_varies, regr_intercept(y, x))
        .when(x_varies, F.min(y))
        .alias("intercept"),
        when(x_varies & y_varies, regr_r2(y, x)).alias("r_squared"),
    )


def fit_default_curves(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a logistic regression of default on the centred, scaled credit score per group, with a unit L2 penalty.

    The penalty keeps the coefficients finite for very small groups and groups with no defaults. Each fit receives
    one row per distinct score (at most 551) and runs Newton's method with step halving until it converges.
    """
    by = list(by)

    def fit_group(counts: pd.DataFrame) -> pd.DataFrame:
        defaults = counts["bad"].to_numpy(float)
        loans = (counts["bad"] + counts["good"]).to_numpy(float)
        design = np.column_stack(
            [np.ones(len(counts)), (counts["score"] - SCORE_CENTRE) / SCORE_SCALE]
        )

        def loss(weights: np.ndarray) -> float:
            log_odds = design @ weights
            return (
                loans @ np.logaddexp(0, log_odds)
                - defaults @ log_odds
                + weights @ weights / 2
            )

        weights = np.zeros(2)
        for _ in range(MAX_NEWTON_ITERATIONS):
            probability = np.exp(-np.logaddexp(0, -design @ weights))
            hessian = (
                design.T * (loans * probability * (1 - probability))
            ) @ design + np.eye(2)
            step = np.linalg.solve(
                hessian, design.T @ (loans * probability - defaults) + weights
            )
            while np.abs(step).max() > 1e-4 and loss(weights - step) > loss(weights):
                step /= 2
            weights -= step
            if np.abs(step).max() < 1e-9:
                totals = {"loans": int(loans.sum()), "defaults": int(defaults.sum())}
                return (
                    counts[by]
                    .head(1)
                    .assign(**totals, intercept=weights[0], slope=weights[1])
                )
        raise ArithmeticError(
            f"no convergence for the group {counts[by].iloc[0].tolist()}"
        )

    fit_schema = StructType.fromDDL(
        "loans bigint, defaults bigint, intercept double, slope double"
    )
    schema = StructType([*scored.select(*by).schema, *fit_schema])
    return (
        count_outcomes_by_score(scored, by, col("credit_score"), is_default())
        .groupBy(*by)
        .applyInPandas(fit_group, schema)
    )


def _load_labelled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_valid_credit_scores(
        *read_tables(spark, data_dir, LOANS, CUSTOMERS)
    ).where(has_valid_dpd())


def grouped_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of days past due on credit score, per country and segment."""
    return fit_linear_regressions(
        _load_labelled_loans(spark, data_dir),
        GROUP_COLUMNS,
        "credit_score",
        "days_past_due",
    )


def grouped_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of default on credit score, per country and segment."""
    return fit_default_curves(_load_labelled_loans(spark, data_dir), GROUP_COLUMNS)

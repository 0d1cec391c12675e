"""Batch scoring of the full loan book with a saved model."""

import json
from dataclasses import dataclass
from datetime import date
from importlib import resources

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exp, lit, struct

from caudal import bank
from caudal.functions.credit import valid_score
from caudal.functions.labels import bucketize
from caudal.functions.values import nan_to_null
from caudal.plans.scoring.features import build_loan_features
from caudal.plans.scoring.models import IMPUTED_RATE, IMPUTED_SCORE, predict
from caudal.plans.views import with_customer_columns
from caudal.sources.files import HadoopFolder
from caudal.sources.schemas import CUSTOMERS, LOANS, TRANSACTIONS
from caudal.sources.storage import resolve_output_folder, replace_table
from caudal.sources.tables import read_tables


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model of default on credit score and interest rate, with imputation values for missing inputs."""

    intercept: float
    score_weight: float
    rate_weight: float
    default_score: int
    default_rate: float
    band_starts: dict[str, float]

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "LogisticModel":
        """Load a model from a JSON file, or the approved model bundled with the library if no path is given."""
        bundled_file = resources.files(__package__) / "approved_model.json"
        return cls(
            **json.loads(
                HadoopFolder(spark, path).read_text()
                if path
                else bundled_file.read_text()
            )
        )


def _imputed_input_columns(default_score: int, default_rate: float) -> list[Column]:
    score = valid_score()
    rate = nan_to_null("interest_rate")
    return [
        coalesce(score, lit(default_score)).alias("score_used"),
        coalesce(rate, lit(default_rate)).alias("rate_used"),
        (score.isNull() | rate.isNull()).alias("imputed"),
    ]


def score_loans(
    loans: DataFrame, customers: DataFrame, model: LogisticModel
) -> DataFrame:
    """Add each loan's probability of default and risk band, along with the model inputs and an ``imputed`` flag."""
    input_cols = _imputed_input_columns(model.default_score, model.default_rate)
    inputs = with_customer_columns(loans, customers, "credit_score").select(
        *loans.columns, *input_cols
    )
    log_odds = (
        model.intercept
        + model.score_weight * col("score_used")
        + model.rate_weight * col("rate_used")
    )
    scored = inputs.withColumn("probability", 1 / (1 + exp(-log_odds)))
    return scored.withColumn("risk_band", bucketize("probability", model.band_starts))


def score_with_trained_model(
    loans: DataFrame,
    customers: DataFrame,
    transactions: DataFrame,
    model_path: str,
    as_of: date = bank.AS_OF_DATE,
) -> DataFrame:
    """Score loans with a model saved by a training job, adding the same columns as ``score_loans`` plus ``label``.

    Risk band thresholds come from the approved model.
    """
    features = build_loan_features(
        loans, customers, transactions, as_of, struct(*loans.columns).alias("loan")
    )
    risk_band = bucketize(
        "probability", LogisticModel.load(loans.sparkSession).band_starts
    ).alias("risk_band")
    predictions = predict(PipelineModel.load(model_path), features)
    return predictions.select(
        "loan.*",
        "label",
        *_imputed_input_columns(IMPUTED_SCORE, IMPUTED_RATE),
        "probability",
        risk_band,
    )


def score_loan_book(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> DataFrame:
    """Score the loan book using a trained model directory, a JSON file of coefficients, or the approved model."""
    if model_path and HadoopFolder(spark, model_path).is_folder():
        return score_with_trained_model(
            *read_tables(spark, data_dir, LOANS, CUSTOMERS, TRANSACTIONS), model_path
        )
    return score_loans(
        *read_tables(spark, data_dir, LOANS, CUSTOMERS),
        LogisticModel.load(spark, model_path),
    )


def credit_batch_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Score every loan with a saved model, assign risk bands and overwrite the scores table.

    ``model_path`` points to a model saved by a training job or to a JSON file of coefficients. If it is omitted, the
    approved model is used.
    """
    scores = score_loan_book(spark, data_dir, model_path)
    scores = scores.select(
        "loan_id", "score_used", "rate_used", "imputed", "probability", "risk_band"
    )
    return replace_table(
        scores, f"{resolve_output_folder(spark, out_dir)}/credit_scores"
    )

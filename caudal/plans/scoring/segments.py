"""Fit user-specified models for each segment of the loan book and score loans with them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from caudal import bank
from caudal.functions.credit import has_valid_dpd
from caudal.operators.combine import lookup, union_by_name
from caudal.operators.regression import ModelSpec, fit_by_group, predict_by_group
from caudal.operators.versions import latest_per_key
from caudal.plans.scoring.features import build_loan_features
from caudal.session import map_concurrently
from caudal.sources.schemas import CUSTOMERS, LOANS, TRANSACTIONS
from caudal.sources.storage import materialize, resolve_output_folder, replace_table
from caudal.sources.tables import read_tables

_NUMERIC_FEATURES = (
    "credit_score",
    "interest_rate",
    "original_amount",
    "tenure_days",
    "tx_count",
    "tx_rejection_rate",
)
# Consumer loans are omitted as the reference category.
_CATEGORICAL_FEATURES = {"product_type": bank.LOAN_PRODUCTS[1:]}

DEFAULT_MODELS = (
    ModelSpec(
        "probability", "logistic", "label", _NUMERIC_FEATURES, _CATEGORICAL_FEATURES
    ),
    ModelSpec(
        "expected_days",
        "linear",
        "days_past_due",
        _NUMERIC_FEATURES,
        _CATEGORICAL_FEATURES,
    ),
)


def fit_and_save_segment_models(
    features: DataFrame, by: Sequence[str], models: Sequence[ModelSpec], path: str
) -> None:
    """Fit every model for every group and overwrite the fitted models table, which includes fit diagnostics."""
    if not models or len(
        {model.name for model in models} - set(features.columns)
    ) < len(models):
        raise ValueError(
            "give at least one model, and each a name that no other model or column has"
        )
    fitted_models = map_concurrently(
        features.sparkSession, lambda model: fit_by_group(features, by, model), models
    )
    replace_table(union_by_name(fitted_models).hint("rebalance"), path)


def score_by_segment(features: DataFrame, path: str) -> DataFrame:
    """Add predictions from the saved models. The columns before ``model`` in their table are the grouping keys."""
    fitted_models = features.sparkSession.read.parquet(path)
    return predict_by_group(
        features,
        fitted_models.columns[: fitted_models.columns.index("model")],
        fitted_models,
    )


def segment_models_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    by: Sequence[str] = ("country_code", "segment"),
    models: Sequence[ModelSpec] = DEFAULT_MODELS,
    as_of: date = bank.AS_OF_DATE,
) -> DataFrame:
    """Fit and save models for every country and segment, then score each loan with its group's models.

    Each entry in ``models`` specifies a model type, target, features and penalty. Targets, features and the grouping
    columns ``by`` can be any credit feature, the loan's country or its days past due. A rerun overwrites both the
    models and the scores.
    """
    loans, customers, transactions = read_tables(
        spark, data_dir, LOANS, CUSTOMERS, TRANSACTIONS
    )
    labelled_loans = latest_per_key(loans, ["loan_id"]).filter(has_valid_dpd())
    extra_cols = col("country_code"), col("days_past_due")
    features = materialize(
        build_loan_features(labelled_loans, customers, transactions, as_of, *extra_cols)
    )

    output_dir = resolve_output_folder(spark, out_dir)
    fit_and_save_segment_models(features, by, models, f"{output_dir}/segment_models")
    group_sizes = features.groupBy(*by).agg(count("*").alias("group_loans"))
    # Add the prediction columns as nulls up front: an empty loan book leaves no fitted models to derive them from.
    null_predictions = {model.name: lit(None).cast("double") for model in models}
    scored = score_by_segment(
        features.withColumns(null_predictions), f"{output_dir}/segment_models"
    )
    scores = lookup(scored, group_sizes, by, nulls_match=True).select(
        "loan_id", *by, "group_loans", "label", *null_predictions
    )
    return replace_table(scores, f"{output_dir}/segment_scores")

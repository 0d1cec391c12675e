"""MLlib pipelines for default prediction, and logging of their training runs."""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from caudal import bank
from caudal.functions.draws import fast_round
from caudal.plans.scoring.monitoring import (
    compute_discrimination_metrics,
    count_outcomes_by_score,
)

# Probabilities are rounded to six decimals, which also bounds the number of distinct values ranked for AUC.
PROBABILITY_DECIMALS = 6

IMPUTED_SCORE = 620
IMPUTED_RATE = 0.2

# Maps each numeric feature to its SQL transformation and the neutral value imputed when it is null.
_NUMERIC_FEATURES = {
    "credit_score": ("credit_score", IMPUTED_SCORE),
    "interest_rate": ("least(greatest(interest_rate, 0), 5)", IMPUTED_RATE),
    "original_amount": ("ln(least(greatest(original_amount, 1), 1e15))", 10),
    "tenure_days": ("tenure_days", 3_000),
    "tx_count": ("ln(1 + tx_count)", 0),
    "tx_mean_amount": ("ln(least(1 + tx_mean_amount, 1e15))", 7),
    "tx_rejection_rate": ("tx_rejection_rate", 0.08),
}
_CATEGORICAL_FEATURES = {
    "product_type": bank.LOAN_PRODUCTS,
    "segment": bank.SEGMENTS,
    "risk_profile": bank.RISK_PROFILES,
    "kyc_status": bank.KYC_STATUSES,
}
_CLASSIFIERS = {
    "logistic regression": LogisticRegression,
    "random forest": RandomForestClassifier,
    "gradient-boosted trees": GBTClassifier,
}


@dataclass(frozen=True)
class ModelCandidate:
    """A classifier type and its MLlib hyperparameters."""

    kind: str
    settings: Mapping[str, float]

    @property
    def description(self) -> str:
        """The classifier type and hyperparameters, formatted for logs and reports."""
        return f"{self.kind} ({', '.join(f'{name}={value}' for name, value in self.settings.items())})"

    def fit(self, loans: DataFrame, seed: int) -> Transformer:
        """Fit the classifier on vectorized loans. Empty input yields a model that always predicts 0.5."""
        if loans.isEmpty():
            return LogisticRegression(maxIter=0).fit(
                _dummy_training_data(loans.sparkSession)
            )
        classifier = _CLASSIFIERS[self.kind](**self.settings)
        return (
            classifier.setSeed(seed) if classifier.hasParam("seed") else classifier
        ).fit(loans)


def _dummy_training_data(spark: SparkSession) -> DataFrame:
    null_cols = {
        name: lit(None).cast("double" if name in _NUMERIC_FEATURES else "string")
        for name in [*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES]
    }
    return vectorize_features(spark.range(2).toDF("label").withColumns(null_cols))


def build_feature_pipeline() -> PipelineModel:
    """Build the pipeline that transforms a feature table into MLlib's ``features`` vector.

    The stages are stateless, so they need no fitting pass and can't leak data across splits. No rows are dropped:
    null numeric values are imputed and flagged, and unknown categories are one-hot encoded as all zeros.
    """
    feature_exprs = {}
    for name, (expr, fill_value) in _NUMERIC_FEATURES.items():
        feature_exprs[f"x_{name}"] = f"if({name} IS NULL, {fill_value}, {expr})"
        feature_exprs[f"x_{name}_missing"] = f"{name} IS NULL"
    for name, categories in _CATEGORICAL_FEATURES.items():
        feature_exprs |= {
            f"x_{name}_{category}": f"lower(trim({name})) <=> '{category.lower()}'"
            for category in categories
        }
    select_list = ", ".join(
        f"double({expr}) AS {name}" for name, expr in feature_exprs.items()
    )
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
        ]
    )


def save_model(classifier: Transformer, path: str) -> None:
    """Save the preprocessing stages and a fitted classifier as a single pipeline that takes a feature table."""
    PipelineModel([*build_feature_pipeline().stages, classifier]).save(path)


def predict(model: Transformer, df: DataFrame) -> DataFrame:
    """Add the model's predicted ``probability`` of default to each row."""
    # Use 1 - P(no default): a random forest trained without any defaults only outputs the probability of class 0.
    probability = fast_round(
        1 - vector_to_array(col("probability"))[0], PROBABILITY_DECIMALS
    )
    return model.transform(df).select(*df.columns, probability.alias("probability"))


def vectorize_features(features: DataFrame, *extra_cols: str) -> DataFrame:
    """Return training data with ``label``, the ``features`` vector and any ``extra_cols``."""
    return (
        build_feature_pipeline()
        .transform(features)
        .select("label", "features", *extra_cols)
    )


def evaluate_predictions(predictions: DataFrame, *by: str) -> DataFrame:
    """Compute ``loans``, ``defaults``, ``auc`` and ``ks`` for each group of predictions."""
    return compute_discrimination_metrics(
        count_outcomes_by_score(
            predictions, by, -col("probability"), col("label") == 1
        ),
        by,
    )


def model_path(output_dir: str, run_id: str) -> str:
    """Return the path of the model saved by the given run."""
    return f"{output_dir}/models/{run_id}"


class TrainingRun:
    """A single training run. Each run has its own model directory, so runs never overwrite each other's models."""

    def __init__(
        self, output_dir: str, job: str, run_id: str | None = None, **parameters
    ):
        self.run_id = run_id or uuid.uuid4().hex
        self.model_path = model_path(output_dir, self.run_id)
        self._log_path = f"{output_dir}/model_runs"
        self._job = job
        self._parameters = parameters

    def log(self, metrics: DataFrame) -> None:
        """Append metrics to the run log, together with the run's parameters and model path."""
        metrics.select(
            lit(self.run_id).alias("run_id"),
            lit(self._job).alias("job"),
            current_timestamp().alias("logged_at"),
            lit(json.dumps(self._parameters, default=str)).alias("parameters"),
            lit(self.model_path).alias("model_path"),
            "description",
            "split",
            "loans",
            "defaults",
            "auc",
            "ks",
        ).write.mode("append").parquet(self._log_path)

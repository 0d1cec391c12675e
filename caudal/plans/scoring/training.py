"""Training and model selection for loan default prediction.

Loans are split by a hash of the customer ID. Loans from the same borrower are correlated, so having them in
both the training and test sets would inflate the metrics. Hashing also makes the split independent of partitioning.
"""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, when

from caudal import bank
from caudal.functions.draws import DEFAULT_SEED, RandomColumnGenerator
from caudal.functions.labels import recode
from caudal.operators.combine import union_by_name
from caudal.plans.scoring.features import load_labelled_features
from caudal.plans.scoring.models import (
    ModelCandidate,
    TrainingRun,
    evaluate_predictions,
    predict,
    save_model,
    vectorize_features,
)
from caudal.session import map_concurrently
from caudal.sources.storage import materialize, resolve_output_folder

DEFAULT_MODEL = ModelCandidate("logistic regression", {"regParam": 0.01, "tol": 1e-4})
CANDIDATES = (
    DEFAULT_MODEL,
    ModelCandidate("logistic regression", {"regParam": 0.1, "tol": 1e-4}),
    ModelCandidate(
        "random forest",
        {"numTrees": 12, "maxDepth": 5, "featureSubsetStrategy": "onethird"},
    ),
    ModelCandidate(
        "gradient-boosted trees", {"maxIter": 6, "maxDepth": 3, "stepSize": 0.3}
    ),
)


def _prepare_training_data(features: DataFrame) -> DataFrame:
    """Drop loans with no ``customer_id`` to split on, and materialize the rest because fitting makes many passes."""
    loans = materialize(features.filter(col("customer_id").isNotNull()))
    if loans.isEmpty():
        raise ValueError(
            "there is no loan with a borrower and a known outcome to learn from"
        )
    return loans


def train(
    features: DataFrame,
    folder: str,
    candidate: ModelCandidate = DEFAULT_MODEL,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
    run_id: str | None = None,
) -> DataFrame:
    """Fit and save a model on the training split, then reload it and score all loans."""
    run = TrainingRun(
        folder, "train", run_id, seed=seed, test_share=test_share, **candidate.settings
    )
    is_test = (
        RandomColumnGenerator(seed, "split", "customer_id").unit("test") < test_share
    )
    loans = _prepare_training_data(
        features.withColumn("split", when(is_test, "test").otherwise("train"))
    )
    save_model(
        candidate.fit(vectorize_features(loans.filter(col("split") == "train")), seed),
        run.model_path,
    )

    predictions = predict(PipelineModel.load(run.model_path), loans)
    predictions = materialize(
        predictions.select("loan_id", "customer_id", "label", "split", "probability")
    )
    metrics = materialize(evaluate_predictions(predictions, "split"))
    run.log(metrics.withColumn("description", lit(candidate.description)))
    return predictions.withColumn(
        "test_auc", metrics.filter(col("split") == "test").select("auc").scalar()
    )


def cross_validate(
    features: DataFrame,
    folder: str,
    candidates: Sequence[ModelCandidate] = CANDIDATES,
    folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Evaluate each candidate on out-of-fold predictions, then refit the best one on all loans and save it."""
    run = TrainingRun(folder, "select", seed=seed, folds=folds)
    fold_no = RandomColumnGenerator(seed, "split", "customer_id").integer(
        "fold", 1, folds + 1
    )
    loans = _prepare_training_data(
        vectorize_features(features.withColumn("fold", fold_no), "customer_id", "fold")
    )
    candidates_by_no = dict(enumerate(candidates, start=1))

    def predict_out_of_fold(trial: tuple[int, int]) -> DataFrame:
        candidate_no, fold = trial
        model = candidates_by_no[candidate_no].fit(
            loans.filter(col("fold") != fold), seed
        )
        return predict(model, loans.filter(col("fold") == fold)).select(
            lit(candidate_no).alias("candidate_no"),
            lit(f"fold {fold}").alias("split"),
            "label",
            "probability",
        )

    trials = product(candidates_by_no, range(1, folds + 1))
    predictions = union_by_name(
        map_concurrently(features.sparkSession, predict_out_of_fold, trials)
    )
    description = recode(
        "candidate_no",
        {no: candidate.description for no, candidate in candidates_by_no.items()},
    )
    metrics = materialize(
        evaluate_predictions(predictions, "candidate_no", "split").withColumn(
            "description", description
        )
    )
    summary = metrics.groupBy("candidate_no", "description").agg(
        F.sum("loans").alias("loans_scored"),
        F.sum("defaults").alias("defaults_scored"),
        avg("auc").alias("mean_auc"),
    )

    best_candidate_no = summary.orderBy(desc("mean_auc"), "candidate_no").first()[
        "candidate_no"
    ]
    save_model(candidates_by_no[best_candidate_no].fit(loans, seed), run.model_path)
    run.log(metrics)
    return summary.withColumn("chosen", col("candidate_no") == best_candidate_no)


def credit_model_train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
    as_of: date = bank.AS_OF_DATE,
) -> DataFrame:
    """Train and save a loan default model, and evaluate it on held-out customers."""
    features = load_labelled_features(spark, data_dir, as_of)
    return train(
        features,
        resolve_output_folder(spark, out_dir),
        test_share=test_share,
        seed=seed,
    )


def credit_model_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folds: int = 3,
    seed: int = DEFAULT_SEED,
    as_of: date = bank.AS_OF_DATE,
) -> DataFrame:
    """Cross-validate loan default models with folds grouped by customer, log every fit and save the best model."""
    features = load_labelled_features(spark, data_dir, as_of)
    return cross_validate(
        features, resolve_output_folder(spark, out_dir), folds=folds, seed=seed
    )

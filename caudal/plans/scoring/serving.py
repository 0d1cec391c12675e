"""Score a later snapshot of the loan book with a previously trained and saved model."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from caudal.functions.draws import DEFAULT_SEED
from caudal.operators.combine import lookup
from caudal.operators.versions import latest_per_key
from caudal.plans.loanbook.changes import CHANGE_ORDER, is_delete, build_loan_versions
from caudal.plans.scoring.batch import score_with_trained_model
from caudal.plans.scoring.features import load_labelled_features
from caudal.plans.scoring.models import model_path
from caudal.plans.scoring.training import train
from caudal.sources.schemas import (
    CUSTOMERS,
    LOAN_CHANGES,
    LOAN_FIELDS,
    LOANS,
    TRANSACTIONS,
)
from caudal.sources.storage import resolve_output_folder, replace_table
from caudal.sources.tables import read_tables

BOOK_DATE = date(2026, 8, 31)


def loan_book_as_of(loans: DataFrame, changes: DataFrame, day: date) -> DataFrame:
    """Return the loan book as of ``day``, with ``is_new`` flagging loans that are not in the initial snapshot."""
    versions = build_loan_versions(loans, changes.filter(col("effective_date") <= day))
    current_loans = latest_per_key(versions, ["loan_id"], CHANGE_ORDER).filter(
        ~is_delete()
    )
    initial_ids = loans.select("loan_id", lit(True).alias("started")).distinct()
    return lookup(current_loans, initial_ids, ["loan_id"]).select(
        *LOAN_FIELDS, col("started").isNull().alias("is_new")
    )


def score_and_save(
    loans: DataFrame,
    customers: DataFrame,
    transactions: DataFrame,
    output_dir: str,
    model_id: str,
    day: date,
) -> DataFrame:
    """Score loans with the model saved as ``model_id`` under ``output_dir``, and overwrite that model's scores."""
    scored = score_with_trained_model(
        loans, customers, transactions, model_path(output_dir, model_id), day
    )
    scores = scored.select(
        "loan_id", "customer_id", "is_new", "label", "probability", "risk_band"
    )
    return replace_table(
        scores.withColumn("model_id", lit(model_id)),
        f"{output_dir}/model_scores/{model_id}",
    )


def credit_model_serving(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model_id: str | None = None,
    day: date = BOOK_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score the loan book as of ``day``, including new loans, with a saved default prediction model.

    ``model_id`` identifies a model saved under ``out_dir`` by a training job. If it is omitted, a model is first
    trained on the initial snapshot.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    if model_id is None:
        model_id = uuid.uuid4().hex
        train(
            load_labelled_features(spark, data_dir),
            output_dir,
            seed=seed,
            run_id=model_id,
        )
    loans, changes, customers, transactions = read_tables(
        spark, data_dir, LOANS, LOAN_CHANGES, CUSTOMERS, TRANSACTIONS
    )
    return score_and_save(
        loan_book_as_of(loans, changes, day),
        customers,
        transactions,
        output_dir,
        model_id,
        day,
    )

"""Tests that validate the credit models on held-out customers and check their optimality conditions."""

import json
from collections import defaultdict
from datetime import date
from statistics import mean

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from caudal import jobs
from caudal.plans.scoring.features import load_labelled_features
from caudal.plans.scoring.models import model_path, predict
from caudal.session import map_concurrently, run_concurrently
from tests.support import (
    assert_proportions,
    run_duckdb_query,
    collect_dicts,
    collect_tuples,
    write_tables,
)

OUTCOMES_SQL = """
    SELECT loan_id, customer_id, l.country_code, segment, credit_score, (days_past_due > 90)::INT AS label
    FROM fact_cartera_creditos l
    LEFT JOIN (FROM dim_clientes QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)) USING (customer_id)
    WHERE days_past_due >= 0 AND customer_id IS NOT NULL
"""


def outcomes(data_dir: str) -> dict[str, dict]:
    return {
        row["loan_id"]: row
        for row in run_duckdb_query(data_dir, OUTCOMES_SQL).to_pylist()
    }


def pairwise_auc(scores_and_labels: list[tuple[float, int]]) -> float:
    positives, negatives = (
        np.array([score for score, label in scores_and_labels if label == class_label])
        for class_label in (1, 0)
    )
    return mean(
        float(np.mean(np.sign(score - negatives) + 1) / 2) for score in positives
    )


def credit_score_auc(loans) -> float:
    return pairwise_auc(
        [
            (-row["credit_score"], row["label"])
            for row in loans
            if row["credit_score"] is not None
        ]
    )


def test_training_splits_by_customer_and_generalizes_to_holdout(spark, large, tmp_path):
    rows = collect_dicts(jobs.credit_model_train(spark, large, str(tmp_path)))
    loans = outcomes(large)
    assert sorted((row["loan_id"], row["label"]) for row in rows) == sorted(
        (k, v["label"]) for k, v in loans.items()
    )
    splits = {(row["customer_id"], row["split"]) for row in rows}
    assert len(splits) == len(dict(splits))
    assert_proportions([split for _, split in splits], {"train": 0.8, "test": 0.2})

    held_out = [row for row in rows if row["split"] == "test"]
    (test_auc,) = {row["test_auc"] for row in rows}
    assert test_auc == pytest.approx(
        pairwise_auc([(row["probability"], row["label"]) for row in held_out])
    )
    assert (
        credit_score_auc(loans[row["loan_id"]] for row in held_out) - 0.02
        < test_auc
        < 0.95
    )

    (logged_run,) = collect_dicts(
        spark.read.parquet(str(tmp_path / "model_runs")).filter("split = 'test'")
    )
    assert (
        json.loads(logged_run["parameters"])["seed"] == 42
        and logged_run["auc"] == test_auc
    )
    rescored_df = predict(
        PipelineModel.load(logged_run["model_path"]),
        load_labelled_features(spark, large),
    )
    assert {(row["loan_id"], row["probability"]) for row in rows} <= set(
        collect_tuples(rescored_df, "loan_id", "probability")
    )


def test_training_retains_edge_case_rows(cluster, awkward):
    rows = collect_dicts(jobs.credit_model_train(cluster, awkward))
    assert sorted(row["loan_id"] for row in rows) == sorted(outcomes(awkward))
    assert all(0 <= row["probability"] <= 1 for row in rows)


def test_auc_is_null_when_no_loans_default(spark, tmp_path):
    loans = [
        {"loan_id": f"L{i}", "customer_id": f"C{i}", "days_past_due": 0}
        for i in range(40)
    ]
    data_dir = write_tables(tmp_path, fact_cartera_creditos=loans)
    training_jobs = [jobs.credit_model_train, jobs.credit_model_selection]
    predictions_df, selection_df = map_concurrently(
        spark, lambda job: job(spark, data_dir), training_jobs
    )
    assert set(collect_tuples(predictions_df, "probability", "test_auc")) == {(0, None)}
    assert collect_tuples(selection_df.drop("description")) == [
        (candidate_no, 40, 0, None, candidate_no == 1) for candidate_no in (1, 2, 3, 4)
    ]


def test_model_selection_scores_each_loan_once_and_saves_best_model(
    spark, large, tmp_path
):
    rows = collect_dicts(jobs.credit_model_selection(spark, large, str(tmp_path)))
    loans = outcomes(large).values()
    assert sorted(row["candidate_no"] for row in rows) == [1, 2, 3, 4]
    assert {(row["loans_scored"], row["defaults_scored"]) for row in rows} == {
        (len(loans), sum(loan["label"] for loan in loans))
    }
    (best,) = [row for row in rows if row["chosen"]]
    assert (
        best["mean_auc"]
        == max(row["mean_auc"] for row in rows)
        > credit_score_auc(loans) - 0.01
    )

    run_log = collect_dicts(spark.read.parquet(str(tmp_path / "model_runs")))
    assert (
        len({(row["description"], row["split"]) for row in run_log})
        == len(run_log)
        == 12
    )
    fold_aucs = [
        row["auc"] for row in run_log if row["description"] == best["description"]
    ]
    assert mean(fold_aucs) == pytest.approx(best["mean_auc"])
    refit_predictions_df = predict(
        PipelineModel.load(run_log[0]["model_path"]),
        load_labelled_features(spark, large),
    )
    assert (
        pairwise_auc(collect_tuples(refit_predictions_df, "probability", "label"))
        > best["mean_auc"] - 0.01
    )


@pytest.mark.parametrize("bank", ["large", "awkward"])
def test_default_curves_minimize_regularized_loss(spark, request, bank):
    data_dir = request.getfixturevalue(bank)
    groups = defaultdict(list)
    for loan in outcomes(data_dir).values():
        if 300 <= (loan["credit_score"] or 0) <= 850:
            groups[loan["country_code"], loan["segment"]].append(
                ((loan["credit_score"] - 600) / 100, loan["label"])
            )
    curves = collect_dicts(jobs.grouped_default_model(spark, data_dir))
    assert len(curves) == len(groups)
    for curve in curves:
        x, label = np.array(groups[curve["country_code"], curve["segment"]]).T
        error = 1 / (1 + np.exp(-curve["intercept"] - curve["slope"] * x)) - label
        assert (curve["loans"], curve["defaults"]) == (len(x), label.sum())
        # The loss is strongly convex with modulus 1, so the gradient bounds the distance to the minimum.
        assert (
            np.hypot(error.sum() + curve["intercept"], error @ x + curve["slope"])
            < 1e-7
        )


def test_batch_scoring_reads_all_parameters_from_saved_model(spark, tmp_path):
    weights = {"intercept": -6.0, "score_weight": 0.01, "rate_weight": 2.0}
    model = weights | {
        "default_score": 500,
        "default_rate": 0.5,
        "band_starts": {"fine": 0, "watch": 0.5},
    }
    (tmp_path / "model.json").write_text(json.dumps(model))
    data_dir = write_tables(tmp_path / "data", fact_cartera_creditos=[{"loan_id": "L"}])
    jobs.credit_batch_score(
        spark, data_dir, str(tmp_path), model_path=str(tmp_path / "model.json")
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "credit_scores"))) == [
        ("L", 500, 0.5, True, 0.5, "watch")
    ]


def test_training_raises_on_empty_input(spark, tmp_path):
    with pytest.raises(ValueError, match="no loan"):
        jobs.credit_model_train(spark, write_tables(tmp_path))


def test_single_borrower_yields_empty_train_or_test_split(spark, tmp_path):
    loans = [
        {"loan_id": f"L{days}", "customer_id": "C", "days_past_due": days}
        for days in (0, 1)
    ]
    data_dir = write_tables(tmp_path, fact_cartera_creditos=loans)
    predictions_df, selection_df = run_concurrently(
        spark,
        lambda: jobs.credit_model_train(spark, data_dir, test_share=1),
        lambda: jobs.credit_model_selection(spark, data_dir),
    )
    assert set(collect_tuples(predictions_df, "probability", "test_auc")) == {
        (0.5, None)
    }
    assert collect_tuples(selection_df.drop("description")) == [
        (candidate_no, 2, 0, None, candidate_no == 1) for candidate_no in (1, 2, 3, 4)
    ]


def test_trained_model_scores_original_and_later_loan_snapshots(spark, tmp_path):
    def make_change(
        op: str, loan_id: str, month: int, days_past_due: int | None = None
    ) -> dict:
        return {
            "op": op,
            "loan_id": loan_id,
            "effective_date": date(2026, month, 1),
            "days_past_due": days_past_due,
        }

    customers = [
        {"customer_id": f"C{i}", "credit_score": 400 + 5 * i} for i in range(60)
    ]
    loans = [
        {
            "loan_id": f"L{i:02d}",
            "customer_id": f"C{i}",
            "days_past_due": 100 * (i < 15),
        }
        for i in range(60)
    ]
    changes = [
        make_change("D", "L00", 5),
        make_change("D", "L01", 9),
        make_change("I", "new", 8, 91),
        make_change("U", "L59", 8, -1),
    ]
    tables = {
        "dim_clientes": customers,
        "fact_cartera_creditos": loans,
        "cambios_cartera": changes,
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    out_dir = str(tmp_path)

    predictions = {
        row["loan_id"]: row
        for row in collect_dicts(jobs.credit_model_serving(spark, data_dir, out_dir))
    }
    assert len(predictions) == 60 and "L00" not in predictions
    assert [
        (predictions[loan_id]["is_new"], predictions[loan_id]["label"])
        for loan_id in ("L01", "new", "L59")
    ] == [
        (False, 1),
        (True, 1),
        (False, None),
    ]
    assert (predictions["L01"]["risk_band"], predictions["L58"]["risk_band"]) == (
        "high",
        "low",
    )

    (model_id,) = {row["model_id"] for row in predictions.values()}
    assert (
        jobs.credit_model_serving(spark, data_dir, out_dir, model_id=model_id).count()
        == 60
    )
    batch_scores_df = jobs.credit_batch_score(
        spark, data_dir, out_dir, model_path=model_path(out_dir, model_id)
    )
    assert (
        dict(collect_tuples(batch_scores_df, "loan_id", "probability"))["L01"]
        == predictions["L01"]["probability"]
    )
    assert len(list((tmp_path / "models").iterdir())) == 1

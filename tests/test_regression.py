"""Tests comparing grouped regression models with an in-memory reference fit of each group."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from caudal import jobs
from caudal.operators.combine import union_by_name
from caudal.operators.regression import ModelSpec, fit_by_group, predict_by_group
from caudal.plans.scoring.segments import DEFAULT_MODELS
from caudal.session import map_concurrently
from caudal.statements import load_job_sql
from tests.support import (
    NAN,
    make_df,
    run_duckdb_query,
    collect_dicts,
    collect_tuples,
    write_tables,
)

INVERSE_LINKS = {
    "linear": lambda score: score,
    "logistic": lambda score: 1 / (1 + np.exp(-score)),
    "poisson": np.exp,
}
INVERSE_LINK_DERIVATIVES = {
    "linear": np.ones_like,
    "logistic": lambda mean: mean * (1 - mean),
    "poisson": lambda mean: mean,
}
FEATURES = {"numeric": ["x", "same", "gappy"], "indicators": {"colour": ["red", "Red"]}}
MODELS = [
    ModelSpec("line", "linear", "amount", **FEATURES, penalty=0.1),
    ModelSpec("chance", "logistic", "event", **FEATURES),
    ModelSpec("rate", "poisson", "visits", **FEATURES, penalty=5),
]
ROWS = "id int, shop string, x double, same double, gappy double, colour string, amount double, event int, visits int"


def build_design_matrix(rows: list[dict], model: ModelSpec) -> np.ndarray:
    columns = [np.ones(len(rows))]
    columns += [
        [row[name] == value for row in rows]
        for name, values in model.indicators.items()
        for value in values
    ]
    for name in model.numeric:
        values = np.array([row[name] for row in rows], float)
        finite_values = values[np.isfinite(values)]
        scaled = (
            (values - finite_values.mean()) / finite_values.std()
            if len(set(finite_values)) > 1
            else 0
        )
        columns.append(np.where(np.isfinite(values), scaled, 0))
    return np.column_stack(columns).astype(float)


def reference_predictions(
    rows: list[dict], group_cols: list[str], key_col: str, model: ModelSpec
) -> dict:
    """Fit each group with damped Newton steps until its gradient is near zero, and return predictions by key."""
    predictions = {}
    for group in {tuple(row[name] for name in group_cols) for row in rows}:
        group_rows = [
            row for row in rows if tuple(row[name] for name in group_cols) == group
        ]
        features = build_design_matrix(group_rows, model)
        target = np.array([row[model.target] for row in group_rows], float)
        weights = np.zeros(features.shape[1])
        for _ in range(2_000):
            mean = INVERSE_LINKS[model.kind](features @ weights)
            gradient = features.T @ (mean - target) + model.penalty * weights
            if np.abs(gradient).max() < 1e-8:
                break
            hessian = features.T * INVERSE_LINK_DERIVATIVES[model.kind](
                mean
            ) @ features + model.penalty * np.eye(len(weights))
            step = np.linalg.solve(hessian, gradient)
            weights -= step / max(1, np.abs(step).max())
        predictions |= dict(
            zip([row[key_col] for row in group_rows], mean, strict=True)
        )
    return predictions


@pytest.fixture(scope="module")
def shops(cluster):
    """Four groups: a large one spanning all partitions, a null key, one with separable classes and a single row."""
    rng, rows = np.random.default_rng(3), []
    for row_id, shop in enumerate(
        ["large"] * 600 + [None] * 80 + ["separable"] * 30 + ["single"]
    ):
        x = rng.normal()
        maybe_missing = [None, NAN, float("inf"), 1.0, 5.0, 9.0][rng.integers(6)]
        event = (
            x > 0
            if shop == "separable"
            else rng.random() < INVERSE_LINKS["logistic"](x - 1)
        )
        colour = [None, "red", "Red", "blue"][row_id % 4]
        visits = rng.poisson(np.exp(1.5 + x / 3))
        rows.append(
            (
                row_id,
                shop,
                1e6 + x,
                0.1,
                maybe_missing,
                colour,
                40 * x + rng.normal(),
                int(event),
                int(visits),
            )
        )
    return make_df(cluster, ROWS, rows).repartition(3)


@pytest.fixture(scope="module")
def fits(cluster, shops, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("fits") / "models")
    union_by_name(
        map_concurrently(
            cluster, lambda model: fit_by_group(shops, ["shop"], model), MODELS
        )
    ).write.parquet(path)
    return cluster.read.parquet(path)


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.kind)
def test_persisted_models_match_per_group_reference_predictions(shops, fits, model):
    actual = dict(
        collect_tuples(
            predict_by_group(shops, ["shop"], fits.filter(col("model") == model.name)),
            "id",
            model.name,
        )
    )
    assert actual == pytest.approx(
        reference_predictions(collect_dicts(shops), ["shop"], "id", model),
        rel=1e-6,
        abs=1e-6,
    )


def test_records_fit_metadata_and_predicts_null_for_unseen_group(shops, fits):
    expected_metadata = [
        (None, 80, True),
        ("large", 600, True),
        ("separable", 30, True),
        ("single", 1, True),
    ]
    assert (
        collect_tuples(fits.select("shop", "rows", "converged").distinct())
        == expected_metadata
    )
    unseen_group_df = predict_by_group(
        shops.limit(1).withColumn("shop", lit("new")), ["shop"], fits
    )
    assert collect_tuples(unseen_group_df, "line", "chance", "rate") == [
        (None, None, None)
    ]


def test_ungrouped_intercept_only_fit_skips_null_targets_and_reports_non_convergence(
    spark,
):
    df = make_df(spark, "y int", [(1,), (1,), (0,), (None,)])
    fit_df = fit_by_group(df, [], ModelSpec("p", "logistic", "y", most_passes=1))
    assert collect_tuples(fit_df, "inputs", "rows", "passes", "converged") == [
        (["constant"], 3, 1, False)
    ]


@pytest.mark.parametrize(
    "settings", [{"kind": "forest"}, {"kind": "linear", "penalty": 0}]
)
def test_rejects_invalid_model_spec(settings):
    with pytest.raises(ValueError, match="a model needs"):
        ModelSpec(name="p", target="y", **settings)


def test_scores_loans_by_segment_and_rerun_overwrites_output(spark, awkward, tmp_path):
    scores = collect_dicts(jobs.segment_models_run(spark, awkward, str(tmp_path)))
    query_template = "SELECT f.*, country_code, days_past_due FROM ({}) f JOIN fact_cartera_creditos USING (loan_id)"
    loans = run_duckdb_query(
        awkward, query_template.format(load_job_sql(jobs.credit_features))
    ).to_pylist()
    for model in DEFAULT_MODELS:
        expected = reference_predictions(
            loans, ["country_code", "segment"], "loan_id", model
        )
        assert {row["loan_id"]: row[model.name] for row in scores} == pytest.approx(
            expected, rel=1e-7, abs=1e-7
        )
    groups = [(row["country_code"], row["segment"]) for row in scores]
    assert [row["group_loans"] for row in scores] == [
        groups.count(group) for group in groups
    ]

    assert jobs.segment_models_run(
        spark, write_tables(tmp_path / "empty"), str(tmp_path)
    ).isEmpty()
    assert spark.read.parquet(str(tmp_path / "segment_models")).isEmpty()

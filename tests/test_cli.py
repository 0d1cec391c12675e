"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from caudal import cli
from caudal.jobs import JOBS_BY_NAME
from caudal.operators.regression import ModelSpec
from caudal.plans.aml.alerts import AlertThresholds


def test_keyword_parameters_become_typed_options():
    parse_args = cli.build_parser().parse_args
    nightly_args = parse_args(
        "nightly_medallion_run --data in --out out --through 2026-05-03 --nights-per-batch 1".split()
    )
    assert (nightly_args.through, nightly_args.nights_per_batch) == (
        date(2026, 5, 3),
        1,
    )
    alert_args = parse_args(
        [
            "aml_alerts",
            "--data",
            "in",
            "--out",
            "out",
            "--limits",
            '{"reporting_limit": 8000}',
        ]
    )
    assert alert_args.limits == AlertThresholds(reporting_limit=8_000)
    models_json = (
        '[{"name": "days", "kind": "poisson", "target": "days_past_due", "penalty": 2}]'
    )
    model_args = parse_args(
        [
            "segment_models_run",
            "--data",
            "in",
            "--out",
            "out",
            "--by",
            "segment",
            "--models",
            models_json,
        ]
    )
    assert (model_args.by, model_args.models) == (
        ["segment"],
        [ModelSpec("days", "poisson", "days_past_due", penalty=2)],
    )
    assert parse_args("build_bank_dataset --out out".split()).data_dir is None
    with pytest.raises(SystemExit):
        parse_args(["portfolio_risk_metrics"])


def test_save_option_writes_job_result(spark, tiny, tmp_path):
    with mock.patch.object(cli, "build_session", return_value=spark):
        cli.main(
            [
                "portfolio_risk_metrics",
                "--data",
                tiny,
                "--by",
                "status",
                "--save",
                str(tmp_path / "result"),
            ]
        )
    saved_df = spark.read.parquet(str(tmp_path / "result"))
    assert saved_df.columns == ["status", "loans", "balance", "npl_ratio", "mora_ratio"]


def test_all_jobs_are_listed_in_help_and_readme():
    help_text = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in JOBS_BY_NAME
        if name not in help_text or f"`{name}`" not in readme
    ] == []

"""Tests for the persisted output of the data quality jobs, plus hand-computed cases."""

from collections import Counter
from datetime import date, timedelta

from caudal import jobs
from caudal.sources.schemas import TRANSACTIONS
from tests.support import (
    NAN,
    assert_matches_sql,
    collect_dicts,
    read_input_rows,
    collect_tuples,
    write_tables,
)


def test_boundary_and_missing_values_pass_checks(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        dim_clientes=[{"credit_score": score} for score in (299, 300, 850, 851, None)],
        fact_cartera_creditos=[
            {"original_amount": 100.0, "outstanding_balance": b}
            for b in (120.0, 120.01, NAN)
        ],
        fact_kpis_diarios=[{"npl_ratio": ratio} for ratio in (0.0, 1.0, NAN)],
    )
    assert collect_tuples(jobs.check_range(spark, data_dir), "observed") == [
        (299,),
        (851,),
    ]
    assert collect_tuples(
        jobs.check_cross_field(spark, data_dir), "rule", "observed"
    ) == [("inflated_balance", 120.01)]


def test_scorecard_failure_counts_match_evidence_table(spark, awkward, tmp_path):
    scorecard = collect_dicts(jobs.quality_scorecard(spark, awkward, str(tmp_path)))
    evidence = collect_tuples(
        spark.read.parquet(str(tmp_path / "quality_evidence")), "rule_no", "row_id"
    )
    assert len(evidence) == len(set(evidence))
    assert Counter(rule_no for rule_no, _ in evidence) == {
        row["rule_no"]: row["rows_failed"] for row in scorecard
    }
    assert [(row_id,) for rule, row_id in evidence if rule == 17] == collect_tuples(
        jobs.check_bucket(spark, awkward), "row_id"
    )


def test_audit_trail_is_incremental_and_idempotent(spark, awkward, tmp_path):
    def run_audit_trail(**date_range):
        return jobs.quality_audit_trail(spark, awkward, str(tmp_path), **date_range)

    assert run_audit_trail(since=date(2026, 4, 7)).count() == 2 * 4
    run_audit_trail(through=date(2026, 4, 7))
    assert_matches_sql(
        run_audit_trail(since=date(2026, 4, 1), through=date(2026, 4, 1)),
        jobs.quality_audit_trail,
        awkward,
    )


def test_audit_sample_has_exact_size_and_distinct_approved_rows(spark, awkward):
    approved = {
        row["row_id"]: row
        for row in read_input_rows(awkward, TRANSACTIONS)
        if row["status"] == "Aprobada"
    }
    sample = collect_dicts(jobs.sample_exact(spark, awkward))
    assert sorted(row.pop("draw_no") for row in sample) == list(range(1, 151))
    assert {row.pop("population") for row in sample} == {len(approved)}
    assert len({row["row_id"] for row in sample}) == 150
    assert all(
        repr(value) == repr(approved[row["row_id"]][name])
        for row in sample
        for name, value in row.items()
    )


def test_flags_load_with_anomalous_failure_rate(spark, tmp_path):
    load_dates = [date(2026, 1, 1) + timedelta(days=offset) for offset in range(12)]
    transactions = [
        {
            "load_date": load_date,
            "transaction_date": load_date,
            "amount": -1.0 if i < (20 if load_date.day == 9 else 1) else 1.0,
        }
        for load_date in load_dates
        for i in range(100)
    ]
    anomalies_df = jobs.load_anomalies(
        spark, write_tables(tmp_path, fact_transacciones=transactions)
    ).filter("anomalous")
    assert collect_tuples(anomalies_df, "run_date", "rule", "rows_failed") == [
        (date(2026, 1, 9), "negative_amount", 20)
    ]

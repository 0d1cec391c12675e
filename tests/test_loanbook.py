"""Tests for loan book upserts, history and risk metrics, using hand-computed cases."""

from datetime import date

import pytest

from caudal import jobs
from caudal.plans.loanbook.month_ends import month_end_dates
from caudal.plans.loanbook.upsert import LoanBook
from caudal.plans.nights import CheckpointLog
from caudal.plans.risk.metrics import compute_risk_metrics
from caudal.sources.schemas import LOANS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    stopping_at,
    table,
    collect_tuples,
    write_tables,
)


def change(
    op: str, loan_id: str, effective_day: int, arrived: int = 31, **columns
) -> dict:
    dates = {
        "effective_date": date(2026, 5, effective_day),
        "batch_date": date(2026, 5, arrived),
    }
    return {"op": op, "loan_id": loan_id, **dates, **columns}


def test_risk_ratios_with_default_and_custom_thresholds(spark):
    loans = [
        ("NI", 1000, 0),
        ("NI", 500, 30),
        ("NI", 300, 31),
        ("NI", 100, 90),
        ("NI", 100, 91),
        ("NI", 700, -5),
    ]
    columns = ("country_code", "outstanding_balance", "days_past_due")
    loans_df = table(
        spark,
        LOANS,
        [dict(zip(columns, loan, strict=True)) for loan in [*loans, ("CR", 0, 200)]],
    )
    assert collect_tuples(compute_risk_metrics(loans_df, ["country_code"])) == [
        ("CR", 1, 0, None, None),
        ("NI", 5, 2000, 0.05, 0.25),
    ]
    assert collect_tuples(
        compute_risk_metrics(loans_df, [], npl_days=60, mora_days=0)
    ) == [(6, 2000, 0.1, 0.5)]


def test_late_arriving_change_does_not_override_newer_update_or_delete(spark, tmp_path):
    changes = [
        change("U", "deleted", 1, arrived=20, days_past_due=1),
        change("D", "deleted", 2, arrived=3),
        change("U", "updated", 2, arrived=3, days_past_due=2),
        change("U", "updated", 1, arrived=20, days_past_due=3),
        change("D", "unknown", 1, arrived=3),
    ]
    loans = [
        {"loan_id": loan_id, "days_past_due": 0}
        for loan_id in ("deleted", "updated", "untouched")
    ]
    data_dir = write_tables(
        tmp_path, fact_cartera_creditos=loans, cambios_cartera=changes
    )
    merged_df = jobs.loan_book_upsert(spark, data_dir, nights_per_batch=1)
    assert collect_tuples(merged_df, "loan_id", "days_past_due", "last_change_id") == [
        ("untouched", 0, None),
        ("updated", 2, 3),
    ]


def test_interrupted_upsert_exposes_last_committed_batch_and_resumes(
    spark, awkward, tmp_path
):
    with stopping_at(CheckpointLog, "record", 3):
        jobs.loan_book_upsert(spark, awkward, str(tmp_path), nights_per_batch=10)
    first_batch_df = jobs.loan_book_upsert(spark, awkward, through=date(2026, 5, 11))
    assert_same_rows(LoanBook(spark, str(tmp_path)).loans(), first_batch_df)
    for _ in range(2):
        resumed_df = jobs.loan_book_upsert(
            spark, awkward, str(tmp_path), nights_per_batch=17
        )
        assert_matches_sql(resumed_df, jobs.loan_book_upsert, awkward)


def test_history_collapses_unchanged_versions_and_leaves_a_gap_after_delete(
    spark, tmp_path
):
    changes = [
        change("U", "L", 2, dpd_bucket="Al_Dia", outstanding_balance=5.0),
        change("U", "L", 4, dpd_bucket="Mayor_90"),
        change("U", "L", 4, dpd_bucket="1-30"),
        change("D", "L", 6),
        change("U", "L", 9, dpd_bucket="1-30"),
    ]
    loans = [{"loan_id": "L", "dpd_bucket": "Al_Dia"}]
    history_df = jobs.loan_history(
        spark,
        write_tables(tmp_path, fact_cartera_creditos=loans, cambios_cartera=changes),
    )
    assert collect_tuples(
        history_df, "version", "valid_from", "valid_to", "dpd_bucket", "is_current"
    ) == [
        (1, date(2026, 4, 30), date(2026, 5, 4), "Al_Dia", False),
        (2, date(2026, 5, 4), date(2026, 5, 6), "1-30", False),
        (3, date(2026, 5, 9), None, "1-30", True),
    ]


def test_projection_applies_pooled_transition_probabilities(spark, tmp_path):
    loans = [
        {"loan_id": loan_id, "days_past_due": 0} for loan_id in ("repaid", "running")
    ]
    data_dir = write_tables(
        tmp_path,
        fact_cartera_creditos=loans,
        cambios_cartera=[change("D", "repaid", 9)],
    )
    projection_df = jobs.delinquency_projection(spark, data_dir).filter(
        "months_ahead = 2 AND expected_loans > 0"
    )
    assert dict(
        collect_tuples(projection_df, "state", "expected_loans")
    ) == pytest.approx({"Al_Dia": 0.64, "closed": 0.36})


def test_month_end_dates_handles_year_boundaries_and_leap_days():
    assert month_end_dates(date(2023, 12, 31), 2) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]

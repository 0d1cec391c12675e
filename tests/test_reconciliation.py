"""Tests for reconciliation outcomes on hand-computed cases."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from unittest import mock

import pytest

from caudal import jobs
from caudal.plans.nights import CheckpointLog
from caudal.plans.reconciliation import breaks
from caudal.sources.schemas import LEDGER, TRANSACTIONS
from caudal.streaming.reconciliation import compute_posting_outcomes
from caudal.streaming.state import create_stateful_session
from tests.support import (
    NAN,
    get_executed_plan,
    make_session,
    stopping_at,
    table,
    collect_tuples,
    write_tables,
)


def make_approved_transaction(transaction_id: str, amount: float, day: int = 1) -> dict:
    base_fields = {
        "customer_id": "C",
        "transaction_date": date(2026, 4, day),
        "status": "Aprobada",
    }
    return {"transaction_id": transaction_id, "amount": amount, **base_fields}


def entry(transaction_id: str | None, amount: str, day: int = 1) -> dict:
    base_fields = {"customer_id": "C", "value_date": date(2026, 4, day)}
    return {"transaction_id": transaction_id, "amount": Decimal(amount), **base_fields}


def test_classifies_each_outcome_and_writes_exceptions_table(spark, tmp_path):
    transactions = [
        make_approved_transaction("cent", 1.005),
        make_approved_transaction("off", 5.0),
        make_approved_transaction("twice", 2.0),
        make_approved_transaction("lost", NAN),
    ]
    ledger = [
        entry("cent", "1.02"),
        entry("cent", "1.02") | {"entry_id": 1},
        entry("off", "4.98"),
        entry("fee", "1"),
    ]
    ledger += [entry("twice", "1"), entry("twice", "1"), entry(None, "9")]
    data_dir = write_tables(
        tmp_path / "data", fact_transacciones=transactions, core_movimientos=ledger
    )
    exceptions = [
        ("fee", Decimal("-1"), "core_only"),
        ("lost", Decimal("0"), "warehouse_only"),
        ("off", Decimal("0.02"), "different"),
        ("twice", Decimal("0"), "duplicated"),
    ]
    columns = ("transaction_id", "gap", "outcome")
    outcomes = collect_tuples(
        jobs.reconcile_ledgers(spark, data_dir, str(tmp_path)), *columns
    )
    assert outcomes == [("cent", Decimal("-0.01"), "matched"), *exceptions]
    assert (
        collect_tuples(
            spark.read.parquet(str(tmp_path / "reconciliation_exceptions")), *columns
        )
        == exceptions
    )


def test_unreferenced_entry_requires_one_to_one_match(spark, tmp_path):
    transactions = [
        make_approved_transaction("sole", 1.0),
        make_approved_transaction("rival 1", 2.0),
        make_approved_transaction("rival 2", 2.0, day=2),
    ]
    transactions += [
        make_approved_transaction("wanted twice", 3.0),
        make_approved_transaction("posted", 4.0),
    ]
    ledger = [
        entry(None, "1", day=4),
        entry(None, "1", day=5),
        entry(None, "2", day=2),
        entry(None, "3"),
    ]
    ledger += [entry(None, "3", day=4), entry(None, "4"), entry("posted", "4")]
    data_dir = write_tables(
        tmp_path, fact_transacciones=transactions, core_movimientos=ledger
    )
    assert collect_tuples(jobs.reconcile_unreferenced(spark, data_dir)) == [
        (1, 1, "matched", "sole"),
        (2, 0, "unmatched", None),
        (3, 2, "ambiguous", None),
        (4, 1, "ambiguous", None),
        (5, 1, "ambiguous", None),
        (6, 0, "unmatched", None),
    ]


def test_breaks_open_age_clear_and_reopen_across_runs_and_failure(spark, tmp_path):
    def make_warehouse_row(
        transaction_id: str, day: int, amount: float, status: str = "Aprobada"
    ) -> dict:
        return {
            "transaction_id": transaction_id,
            "load_date": date(2026, 1, day),
            "amount": amount,
            "status": status,
        }

    def make_posting(
        entry_id: int, transaction_id: str | None, day: int, amount: str
    ) -> dict:
        posted_at = datetime(2026, 1, day, 1, tzinfo=timezone.utc)
        return {
            "entry_id": entry_id,
            "transaction_id": transaction_id,
            "posted_at": posted_at,
            "amount": Decimal(amount),
        }

    warehouse = [
        make_warehouse_row("A", 2, 10.0),
        make_warehouse_row("A", 9, 10.0, "Rechazada"),
        make_warehouse_row("B", 2, 5.0),
    ]
    ledger = [
        make_posting(1, "A", 3, "4"),
        make_posting(2, "A", 5, "5.99"),
        make_posting(2, "A", 5, "5.99"),
        make_posting(3, "B", 1, "5"),
    ]
    ledger += [make_posting(4, "fee", 31, "1"), make_posting(5, None, 31, "1")]
    data_dir = write_tables(
        tmp_path / "data", fact_transacciones=warehouse, core_movimientos=ledger
    )

    def run_job(**options) -> list[tuple]:
        return collect_tuples(
            jobs.nightly_break_register(spark, data_dir, str(tmp_path), **options)
        )

    assert run_job(through=date(2026, 1, 4)) == [
        ("A", date(2026, 1, 2), None, 10, 6, 2)
    ]
    with stopping_at(CheckpointLog, "record", 1):
        run_job()
    assert (
        run_job()
        == run_job()
        == [
            ("A", date(2026, 1, 2), date(2026, 1, 6), 10, 6, 4),
            ("A", date(2026, 1, 9), None, Decimal("-9.99"), Decimal("-9.99"), 23),
            ("fee", date(2026, 2, 1), None, -1, -1, 0),
        ]
    )


def midnight(day: int) -> datetime:
    return datetime(2026, 4, day, tzinfo=timezone.utc)


@pytest.mark.parametrize("days_to_post", [0, 1, 3, 4])
def test_posting_counts_toward_every_window_containing_it(spark, days_to_post):
    days = range(1, 13)
    posting_days = [3, 4, 5, 5, 10]
    transactions_df = table(
        spark, TRANSACTIONS, [make_approved_transaction("T", 1.0, day) for day in days]
    )
    postings_df = table(
        spark,
        LEDGER,
        [entry("T", str(day)) | {"posted_at": midnight(day)} for day in posting_days],
    )
    outcomes_df = compute_posting_outcomes(
        transactions_df.select("row_id", "transaction_id", "transaction_date"),
        postings_df,
        days_to_post,
    )

    def build_expected_row(day: int) -> tuple:
        on_time_days = [
            posting_day
            for posting_day in posting_days
            if day <= posting_day < day + days_to_post
        ]
        first_posted_at, outcome = (
            (midnight(min(on_time_days)), "posted")
            if on_time_days
            else (None, "overdue")
        )
        return (
            "T",
            date(2026, 4, day),
            len(on_time_days),
            sum(on_time_days),
            first_posted_at,
            outcome,
        )

    assert collect_tuples(outcomes_df) == [build_expected_row(day) for day in days]


def test_stream_keeps_at_most_two_state_rows_per_posting_and_handles_edge_cases(
    spark, tmp_path
):
    transactions = [
        make_approved_transaction("T", 1.0),
        make_approved_transaction("T", 1.0) | {"row_id": 1},
        make_approved_transaction(None, 1.0),
        make_approved_transaction("", 1.0),
    ]
    transactions += [make_approved_transaction("T", 1.0) | {"transaction_date": None}]
    on_time = {"posted_at": midnight(2)}
    ledger = [
        entry("T", "1") | on_time,
        entry("T", "1") | on_time | {"entry_id": 1},
        entry(None, "1") | on_time,
    ]
    ledger += [entry("", "1") | {"posted_at": None}]
    data_dir = write_tables(
        tmp_path / "data", fact_transacciones=transactions, core_movimientos=ledger
    )
    assert collect_tuples(
        jobs.stream_reconciliation(spark, data_dir, str(tmp_path))
    ) == [
        (1, "T", 1, 1, midnight(2), "posted"),
        (1, "T", 1, 1, midnight(2), "posted"),
        (3, None, None, None, None, None),
        (4, "", 0, 0, None, "overdue"),
    ]
    state_df = (
        create_stateful_session(spark)
        .read.format("statestore")
        .load(str(tmp_path / "posting_monitor/checkpoint"))
    )
    assert 1 <= state_df.filter("key.transaction_id = 'T'").count() <= 2


def test_batch_pushes_down_ledger_time_filter_without_dropping_entries(spark, tmp_path):
    end_of_day = midnight(3) - timedelta(microseconds=1)
    posted_at_by_id = {
        "first": midnight(2),
        "last": end_of_day,
        "next": midnight(3),
        "never": None,
        None: midnight(2),
    }
    ledger = [
        entry(transaction_id, "1") | {"posted_at": posted_at}
        for transaction_id, posted_at in posted_at_by_id.items()
    ]
    data_dir = write_tables(
        tmp_path / "data", core_movimientos=[*ledger, ledger[0] | {"entry_id": 1}]
    )
    session = make_session(spark, {"spark.sql.maxMetadataStringLength": "2000"})
    with mock.patch.object(
        breaks, "materialize", wraps=breaks.materialize
    ) as materialize_spy:
        register_df = jobs.nightly_break_register(
            session, data_dir, str(tmp_path), days_per_batch=1
        )
    assert collect_tuples(register_df, "transaction_id", "opened_on", "last_gap") == [
        ("first", date(2026, 4, 3), -1),
        ("last", date(2026, 4, 3), -1),
        ("next", date(2026, 4, 4), -1),
    ]
    plan = get_executed_plan(materialize_spy.call_args.args[0])
    assert "GreaterThanOrEqual(posted_at" in plan and "LessThan(posted_at" in plan

"""Tests for streaming dormancy detection against a row-by-row reference implementation."""

import random
from datetime import date, timedelta

import pytest

from caudal import jobs
from caudal.plans.nights import CheckpointLog
from caudal.streaming.dormancy import DormancyMonitor
from caudal.streaming.sinks import checkpoint_path
from caudal.streaming.state import create_stateful_session
from tests.support import make_session, stopping_at, collect_tuples, write_tables


def day(offset: int | None) -> date | None:
    return None if offset is None else date(2025, 1, 1) + timedelta(days=offset)


def make_transaction(
    customer_id: str | None,
    event_day: int | None,
    load_day: int,
    status: str = "Aprobada",
) -> dict:
    dates = {"transaction_date": day(event_day), "load_date": day(load_day)}
    return {
        "transaction_id": f"T{event_day}-{load_day}",
        "customer_id": customer_id,
        "status": status,
        **dates,
    }


def reference_dormancy_events(rows: list[dict], silent_days: int) -> list[tuple]:
    last_active, events, as_of_date = {}, [], max(row["load_date"] for row in rows)
    for row in sorted(rows, key=lambda row: row["load_date"]):
        customer_id, event_date = row["customer_id"], row["transaction_date"]
        if row["status"] == "Aprobada" and customer_id is not None and event_date:
            if (
                inactive_days := (
                    event_date - last_active.get(customer_id, event_date)
                ).days
            ) > silent_days:
                events.append(
                    (
                        customer_id,
                        last_active[customer_id],
                        "reactivated",
                        event_date,
                        row["transaction_id"],
                        inactive_days,
                    )
                )
            last_active[customer_id] = max(
                event_date, last_active.get(customer_id, event_date)
            )
    events += [
        (customer_id, event_date, "dormant", None, None, (as_of_date - event_date).days)
        for customer_id, event_date in last_active.items()
    ]
    return sorted(event for event in events if event[-1] > silent_days)


def test_inactivity_timeout_marks_customer_dormant_and_late_row_retracts_it(
    cluster, tmp_path
):
    rows = [
        make_transaction(customer_id, 0, 1) for customer_id in ("gone", "back", "late")
    ] + [make_transaction("edge", 10, 1), make_transaction(None, None, 100, "x")]
    rows += [
        make_transaction("back", 91, 101),
        make_transaction("back", 50, 101),
        make_transaction("late", 90, 101),
    ]
    data_dir = write_tables(tmp_path / "data", fact_transacciones=rows)
    out_dir = str(tmp_path)

    first_run_df = jobs.stream_dormant_accounts(
        cluster, data_dir, out_dir, through=day(100), batches=1
    )
    assert collect_tuples(first_run_df, "customer_id", "outcome") == [
        ("back", "dormant"),
        ("gone", "dormant"),
        ("late", "dormant"),
    ]
    assert collect_tuples(jobs.stream_dormant_accounts(cluster, data_dir, out_dir)) == [
        ("back", day(0), "reactivated", day(91), "T91-101", 91),
        ("edge", day(10), "dormant", None, None, 91),
        ("gone", day(0), "dormant", None, None, 101),
    ]
    events_df = DormancyMonitor(cluster, out_dir).events()
    assert collect_tuples(events_df.filter("customer_id = 'late'"), "outcome") == [
        ("dormant",),
        ("withdrawn",),
    ]


def test_alerts_are_emitted_exactly_once_after_crash(cluster, tmp_path):
    rng = random.Random(8)
    rows = [make_transaction("old", -25_000, 0)]
    for _ in range(900):
        customer_id = rng.choice(["hot"] * 15 + [None, "", *map(str, range(28))])
        load_day = rng.randrange(200)
        event_day = rng.choice(
            [load_day, load_day, load_day - 1, load_day - 30, load_day + 3, None]
        )
        rows.append(
            make_transaction(
                customer_id,
                event_day,
                load_day,
                rng.choice(["Aprobada"] * 4 + ["aprobada"]),
            )
        )
    data_dir = write_tables(tmp_path / "data", fact_transacciones=rows)
    with stopping_at(CheckpointLog, "record", 2):
        jobs.stream_dormant_accounts(cluster, data_dir, str(tmp_path), silent_days=12)
    resumed_df = jobs.stream_dormant_accounts(
        cluster, data_dir, str(tmp_path), silent_days=12, batches=1
    )
    assert collect_tuples(resumed_df) == reference_dormancy_events(rows, 12)
    events = collect_tuples(
        DormancyMonitor(cluster, str(tmp_path), silent_days=12).events()
    )
    assert len(events) == len(set(events))


def test_resume_rejects_changed_inactivity_threshold(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    assert (
        collect_tuples(
            jobs.stream_dormant_accounts(spark, data_dir, str(tmp_path), silent_days=12)
        )
        == []
    )
    with pytest.raises(ValueError, match="was started with"):
        jobs.stream_dormant_accounts(spark, data_dir, str(tmp_path), silent_days=13)


def test_sharding_bounds_state_key_count(spark, tmp_path):
    rows = [
        make_transaction(f"C{i}", event_day, event_day)
        for i in range(5_000)
        for event_day in (0, i % 200)
    ]
    data_dir = write_tables(tmp_path / "data", fact_transacciones=rows)
    out_dir = str(tmp_path)
    assert collect_tuples(
        jobs.stream_dormant_accounts(spark, data_dir, out_dir, batches=1)
    ) == reference_dormancy_events(rows, 90)
    state_df = (
        create_stateful_session(spark)
        .read.format("statestore")
        .load(checkpoint_path(DormancyMonitor(spark, out_dir).folder))
    )
    assert 500 < state_df.count() <= 1_024


def test_customers_in_same_shard_become_dormant_independently(cluster, tmp_path):
    rows = [
        make_transaction("first", 0, 2),
        make_transaction("second", 1, 2),
        make_transaction("third", 2, 2),
        make_transaction(None, None, 91),
        make_transaction(None, None, 92),
    ]
    rows += [make_transaction("first", 93, 93)]
    data_dir = write_tables(tmp_path / "data", fact_transacciones=rows)
    out_dir = str(tmp_path)
    for as_of_day, expected_dormant in {
        91: ["first"],
        92: ["first", "second"],
        93: ["second", "third"],
    }.items():
        result_df = jobs.stream_dormant_accounts(
            cluster, data_dir, out_dir, through=day(as_of_day), batches=1, shards=1
        )
        assert [
            customer_id
            for customer_id, outcome in collect_tuples(
                result_df, "customer_id", "outcome"
            )
            if outcome == "dormant"
        ] == expected_dormant
    assert DormancyMonitor(cluster, out_dir, shards=1).events().count() == 4


def test_shard_split_across_unordered_arrow_batches_is_processed_in_arrival_order(
    spark, tmp_path
):
    rng, rows = random.Random(3), []
    for row_id in range(1_500):
        load_day = rng.randrange(120)
        row = make_transaction(
            rng.choice(["hot"] * 40 + [*map(str, range(80))]),
            load_day - rng.choice([0, 0, 1, 20, -4]),
            load_day,
        )
        rows.append({**row, "row_id": row_id, "transaction_id": f"T{row_id}"})
    data_dir = write_tables(
        tmp_path / "data", fact_transacciones=rng.sample(rows, len(rows))
    )
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "25",
    }
    result_df = jobs.stream_dormant_accounts(
        make_session(spark, conf), data_dir, silent_days=9, shards=2
    )
    assert collect_tuples(result_df) == reference_dormancy_events(rows, 9)


def test_monitor_rejects_zero_shards_and_changed_shard_count(spark, tmp_path):
    with pytest.raises(ValueError, match="at least one shard"):
        DormancyMonitor(spark, str(tmp_path), shards=0)
    DormancyMonitor(spark, str(tmp_path), shards=4)
    with pytest.raises(ValueError, match="was started with"):
        DormancyMonitor(spark, str(tmp_path), shards=8)

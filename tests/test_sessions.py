"""Tests comparing streaming sessionization with a single sorted pass over the full event log."""

import random
from datetime import datetime, timedelta, timezone
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from caudal import jobs
from caudal.sources.schemas import TABLE_COLUMNS, STEP_TOGGLES, to_ddl
from caudal.sources.tables import table_path
from caudal.streaming.sessions import StudySessions
from caudal.streaming.sinks import BatchTable
from tests.support import make_arrow_table, stopping_at, collect_tuples

MIDNIGHT = datetime(2026, 1, 1, tzinfo=timezone.utc)


def at_minute(minutes: float) -> datetime:
    return MIDNIGHT + timedelta(minutes=minutes)


def deliver(data_dir: Path, file_no: int, toggles: list[tuple]) -> str:
    source_dir = Path(table_path(str(data_dir), STEP_TOGGLES))
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(to_ddl(TABLE_COLUMNS[STEP_TOGGLES]), toggles),
        source_dir / f"{file_no}.parquet",
    )
    return str(data_dir)


def reference_sessions(toggles: list[tuple], gap_minutes: int) -> list[tuple]:
    sessions = []
    for _, user_toggles in groupby(
        sorted(set(toggles), key=lambda row: (row[1], row[5])), key=lambda row: row[1]
    ):
        sessions.append([next(user_toggles)])
        for toggle in user_toggles:
            if toggle[5] - sessions[-1][-1][5] > timedelta(minutes=gap_minutes):
                sessions.append([])
            sessions[-1].append(toggle)
    return [
        (
            session[0][1],
            session[0][5],
            session[-1][5],
            len(session),
            len({row[2:4] for row in session}),
            len({row[2:5] for row in session}),
        )
        for session in sessions
    ]


def test_closed_sessions_are_evicted_from_state_and_merged_by_late_event(
    cluster, tmp_path
):
    def make_toggle(toggle_id: int, minutes: float, user_id: int = 1) -> tuple:
        return (
            toggle_id,
            user_id,
            1,
            "track",
            f"step {toggle_id % 2}",
            at_minute(minutes),
        )

    def run_job(file_no: int, toggles: list[tuple]) -> list[tuple]:
        sessions_df = jobs.stream_study_sessions(
            cluster, deliver(tmp_path, file_no, toggles), str(tmp_path), wait_minutes=60
        )
        return collect_tuples(sessions_df, "session_start", "session_end", "toggles")

    sessions = StudySessions(cluster, str(tmp_path))
    closed_sessions = [
        (at_minute(-30), at_minute(0), 2),
        (at_minute(60), at_minute(60), 1),
    ]
    open_session = (at_minute(500), at_minute(500), 1)
    assert run_job(
        0,
        [
            make_toggle(1, -30),
            make_toggle(2, 0),
            make_toggle(3, 60),
            make_toggle(4, 500, user_id=2),
        ],
    ) == [*closed_sessions, open_session]
    assert (
        collect_tuples(sessions.finished(), "session_start", "session_end", "toggles")
        == closed_sessions
    )
    assert collect_tuples(sessions.held(), "user_id") == [(2,)]

    merged_sessions = run_job(
        1, [make_toggle(5, 30), make_toggle(1, -30), make_toggle(6, 470, user_id=2)]
    )
    assert merged_sessions == [
        (at_minute(-30), at_minute(60), 4),
        (at_minute(470), at_minute(500), 2),
    ]
    assert collect_tuples(sessions.finished(), "toggles", "steps_touched") == [(4, 2)]
    assert collect_tuples(sessions.toggles().filter("late"), "toggle_id") == [
        (1,),
        (5,),
    ]


def test_sessions_are_unaffected_by_late_events_duplicates_and_restart(
    cluster, tmp_path
):
    """Cover a two-day session, idle periods of exactly the gap or a microsecond more, and pre-epoch timestamps."""
    rng = random.Random(6)
    user_event_times = [(0, at_minute(minutes)) for minutes in range(0, 3_000, 10)]
    for _ in range(500):
        user_event_times.append(
            (
                rng.randrange(1, 4),
                at_minute(10 * rng.randrange(300))
                + timedelta(microseconds=rng.randrange(2)),
            )
        )
    user_event_times += [
        (4, datetime(1969, 12, 31, hour, tzinfo=timezone.utc)) for hour in (1, 1, 23)
    ]
    toggles = [
        (i, user_id, *map(rng.choice, [(1, 2), "aA", "xyz"]), event_time)
        for i, (user_id, event_time) in enumerate(user_event_times)
    ]
    delays = [timedelta(minutes=minutes) for minutes in (0, 0, 40, 2_000)]
    arrivals = sorted(
        toggles + toggles[::5], key=lambda row: row[5] + rng.choice(delays)
    )
    for file_no in range(3):
        deliver(tmp_path, file_no, arrivals[file_no * 330 : (file_no + 1) * 330])

    def run_job() -> list[tuple]:
        base_dir = str(tmp_path)
        return collect_tuples(
            jobs.stream_study_sessions(
                cluster, base_dir, base_dir, gap_minutes=20, wait_minutes=15
            )
        )

    with stopping_at(BatchTable, "write", 6):
        run_job()
    assert run_job() == reference_sessions(toggles, 20)


def test_rejects_zero_session_gap(spark):
    with pytest.raises(ValueError, match="gap"):
        StudySessions(spark, None, gap_minutes=0)


def test_restart_allows_changing_watermark_delay_but_not_session_gap(spark, tmp_path):
    for wait_minutes in (15, 60):
        StudySessions(spark, str(tmp_path), gap_minutes=20, wait_minutes=wait_minutes)
    with pytest.raises(ValueError, match="was started with"):
        StudySessions(spark, str(tmp_path), gap_minutes=21)

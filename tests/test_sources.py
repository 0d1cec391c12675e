"""Tests for table storage, the landing zone and the shared scratch directory."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from caudal import jobs
from caudal.plans.nights import CheckpointLog
from caudal.sources.history import HistoryTable
from caudal.sources.landing import write_landing_files, read_landed_lines
from caudal.sources.records import CSV_HEADER, parse_lines
from caudal.sources.storage import (
    materialize,
    passing_scratch,
    read_parquet_or_empty,
    replace_table,
    restate_partitions,
    get_shared_folder,
)
from caudal.sources.tables import conform_to_schema
from tests.support import NAN, get_executed_plan, make_df, make_session, collect_tuples

DATED_SCHEMA = "day date, value bigint"
MARCH, APRIL = date(2026, 3, 31), date(2026, 4, 1)


def test_conform_to_schema_casts_adds_and_drops_columns(spark):
    raw_df = make_df(
        spark,
        "extra int, rate double, score string",
        [(1, NAN, "700"), (2, 0.5, "alto")],
    )
    conformed_df = conform_to_schema(
        raw_df, {"score": "bigint", "rate": "double", "day": "date"}
    )
    assert conformed_df.dtypes == [
        ("score", "bigint"),
        ("rate", "double"),
        ("day", "date"),
    ]
    assert collect_tuples(conformed_df) == [(None, 0.5, None), (700, None, None)]


def make_stub_session(master: str, conf: dict):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared/caudal"
    )
    assert get_shared_folder(make_stub_session("local[2]", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(3))
    assert collect_tuples(df) == [(0,), (1,), (2,)]
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_scratch_cleanup_removes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(1))
    with passing_scratch(spark):
        scoped_df = materialize(outer_df)
    dfs = outer_df, scoped_df, materialize(outer_df)
    assert [
        Path(df.inputFiles()[0].removeprefix("file://")).exists() for df in dfs
    ] == [True, False, True]


def test_replace_table_drops_old_partitions_in_dynamic_overwrite_mode(spark, tmp_path):
    session = make_session(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    )
    replace_table(make_df(session, DATED_SCHEMA, [(MARCH, 1)]), str(tmp_path), ["day"])
    assert collect_tuples(
        replace_table(
            make_df(session, DATED_SCHEMA, [(APRIL, 2)]), str(tmp_path), ["day"]
        )
    ) == [(APRIL, 2)]


def test_landing_files_round_trip(spark, tmp_path):
    # Synthetic edge cases for line content and file names.
    texts = [
        "\N{BYTE ORDER MARK}first",
        " padded\t",
        "carriage\rreturn\r",
        "😀" * 9_000,
        "twice",
        "twice",
    ]
    lines = [(text, APRIL, name) for text in texts for name in ("a.csv", "ñ/b c=%.csv")]
    write_landing_files(
        make_df(spark, "raw_line string, batch_date date, file_name string", lines),
        str(tmp_path),
    )
    assert collect_tuples(
        read_landed_lines(spark, str(tmp_path)).filter("raw_line != ''")
    ) == sorted(lines)


def test_external_files_are_read_in_batch_and_streaming_modes(spark, tmp_path):
    partition_dir = tmp_path / "landing" / f"batch_date={APRIL}"
    partition_dir.mkdir(parents=True)
    assert read_landed_lines(spark, str(partition_dir.parent)).isEmpty()
    (partition_dir / "tx 1+%.csv").write_bytes(
        f"{CSV_HEADER}\r\nT1,,,,2.5,,,,,Aprobada\r\ncut off".encode("utf-8-sig")
    )
    expected = [
        ("tx 1+%.csv", APRIL, None, "cut off"),
        ("tx 1+%.csv", APRIL, "Aprobada", None),
    ]

    jobs.stream_file_ingest(
        spark, "", str(tmp_path), landing_dir=str(partition_dir.parent), batches=1
    )
    streamed_df = spark.read.parquet(str(tmp_path / "file_ingest" / "tables"))
    for bronze_df in (
        parse_lines(read_landed_lines(spark, str(partition_dir.parent))),
        streamed_df,
    ):
        assert (
            collect_tuples(
                bronze_df, "file_name", "batch_date", "status", "corrupt_record"
            )
            == expected
        )


def test_restate_partitions_clears_empty_partitions_and_preserves_unlisted_ones(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    may = date(2026, 5, 1)
    assert collect_tuples(read_parquet_or_empty(spark, path, DATED_SCHEMA)) == []
    restate_partitions(
        make_df(spark, DATED_SCHEMA, [(MARCH, 1), (APRIL, 2), (may, 3)]),
        path,
        "day",
        [MARCH, APRIL, may],
    )
    restate_partitions(
        make_df(spark, DATED_SCHEMA, [(APRIL, 4)]), path, "day", [APRIL, may]
    )
    assert collect_tuples(read_parquet_or_empty(spark, path, DATED_SCHEMA)) == [
        (MARCH, 1),
        (APRIL, 4),
    ]


def test_checkpoint_log_keeps_latest_entry_per_batch_date(spark, tmp_path):
    log = CheckpointLog(spark, str(tmp_path / "log"))
    for entries in (
        {},
        {str(MARCH): [1, -5], str(APRIL): [2, 2**40]},
        {str(MARCH): [3, 0]},
    ):
        log.record(entries)
    reopened = CheckpointLog(spark, str(tmp_path / "log"))
    assert (reopened.batches, reopened.last_night()) == (3, APRIL)
    assert (
        reopened.finished
        == log.finished
        == {str(MARCH): [3, 0], str(APRIL): [2, 2**40]}
    )


def make_history_table(session, base_dir) -> HistoryTable:
    return HistoryTable(
        session,
        str(base_dir / "it's 100%" / "history"),
        {"id": "string", "day": "date"},
        "id",
        "day",
    )


def test_history_reload_overwrites_partitions_even_without_new_rows(cluster, tmp_path):
    history = make_history_table(cluster, tmp_path)
    history.replace(
        make_df(
            cluster, "id string, day date", [("a", None), ("a", MARCH), ("b", APRIL)]
        ),
        [MARCH, APRIL],
    )
    history.replace(
        make_df(cluster, "id string, day date", [("c", MARCH)]), [MARCH, APRIL]
    )
    assert collect_tuples(history.read()) == [("a", None), ("c", MARCH)]
    cluster.sql(f"DROP TABLE {history.name}")
    assert collect_tuples(make_history_table(cluster, tmp_path).read()) == [
        ("a", None),
        ("c", MARCH),
    ]


def test_batch_join_does_not_shuffle_bucketed_history(spark, cluster, tmp_path):
    """The table keeps the three buckets it was created with, even in a session with eight shuffle partitions."""
    no_broadcast_session = make_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    for session, day in [(cluster, MARCH), (no_broadcast_session, APRIL)]:
        history = make_history_table(session, tmp_path)
        history.replace(
            make_df(
                session, "id string, day date", [(f"T{i:02d}", day) for i in range(50)]
            ),
            [day],
        )
        session.sql(f"DROP TABLE {history.name}")
    versions_df = make_history_table(no_broadcast_session, tmp_path).versions_of(
        make_df(no_broadcast_session, "id string", [("T07",), ("T07",), ("T99",)])
    )
    assert collect_tuples(versions_df) == [("T07", MARCH), ("T07", APRIL)]
    history_side, scan = get_executed_plan(versions_df).split("FileScan")
    assert "Exchange" not in history_side and re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(id,T07\)", scan
    )

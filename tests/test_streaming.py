"""Tests that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import os
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from caudal import jobs
from caudal.plans.aml.alerts import AlertThresholds
from caudal.sources.schemas import (
    BRANCHES,
    CUSTOMERS,
    LANDED_LINES,
    LEDGER,
    LOAN_CHANGES,
    TRANSACTIONS,
)
from caudal.sources.tables import table_path
from caudal.streaming.daily_totals import DailyTotals
from caudal.streaming.feeds import read_table_stream
from caudal.streaming.reconciliation import PostingMonitor
from caudal.streaming.sinks import BatchTable
from caudal.streaming.structuring import StructuringAlerts
from tests.support import assert_matches_sql, stopping_at, write_tables

FEED_TIME_COLUMNS = {
    TRANSACTIONS: "load_date",
    LEDGER: "posted_at",
    LOAN_CHANGES: "effective_date",
}
NUM_DELIVERIES = 3


def deliver(source_dir: str, target_dir: Path, *delivery_indices: int) -> str:
    """Write the given deliveries to the feed directories, newest rows first and with older mtimes on later files."""
    for name, time_col in FEED_TIME_COLUMNS.items():
        rows = pq.read_table(table_path(source_dir, name)).sort_by(
            [(time_col, "descending")]
        )
        chunk_size = -(-rows.num_rows // NUM_DELIVERIES)
        feed_dir = Path(table_path(str(target_dir), name))
        feed_dir.mkdir(parents=True, exist_ok=True)
        for index in delivery_indices:
            pq.write_table(
                rows.slice(index * chunk_size, chunk_size),
                feed_dir / f"{index}.parquet",
            )
            os.utime(
                feed_dir / f"{index}.parquet", (0, 1_700_000_000 - index * 30 * 86_400)
            )
    for name in (CUSTOMERS, BRANCHES):
        pq.write_table(
            pq.read_table(table_path(source_dir, name)),
            table_path(str(target_dir), name),
        )
    return str(target_dir)


def list_batch_commits(out_dir: Path) -> list[Path]:
    return sorted(out_dir.glob("*/checkpoint/commits/[0-9]*"))


def delete_last_commit(out_dir: Path) -> None:
    """Simulate a crash between the sink write and the checkpoint commit, so that Spark replays the batch."""
    last_commit = list_batch_commits(out_dir)[-1]
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "stopped_write"),
    [
        (jobs.stream_dedup_ledger, None),
        (jobs.stream_daily_totals, 2),
        (jobs.stream_loan_state, 2),
        (jobs.stream_aml_structuring, 4),
        (jobs.stream_reconciliation, 2),
        (jobs.stream_quality_gate, None),
    ],
)
def test_output_is_unaffected_by_late_files_restarts_and_replayed_batches(
    spark, awkward, tmp_path, job, stopped_write
):
    """Jobs that write through ``BatchTable`` are also interrupted before the last write of their second batch."""
    input_dir = deliver(awkward, tmp_path / "live", 0, 1)
    out_dir = tmp_path / "out"
    if stopped_write:
        with stopping_at(BatchTable, "write", stopped_write):
            job(spark, input_dir, str(out_dir))
    job(spark, input_dir, str(out_dir))
    delete_last_commit(out_dir)
    deliver(awkward, tmp_path / "live", 2)
    assert_matches_sql(job(spark, input_dir, str(out_dir)), job, awkward)
    assert len(list_batch_commits(out_dir)) == NUM_DELIVERIES


def test_single_file_source_is_split_into_batches_and_processed_once(
    spark, awkward, tmp_path
):
    for _ in range(2):
        totals_df = jobs.stream_daily_totals(spark, awkward, str(tmp_path), batches=4)
        assert_matches_sql(totals_df, jobs.stream_daily_totals, awkward)
        assert len(list_batch_commits(tmp_path)) == 4


def test_replaced_single_file_source_raises(spark, tmp_path):
    read_table_stream(
        spark, write_tables(tmp_path / "data"), LEDGER, str(tmp_path), batches=2
    )
    updated_dir = write_tables(tmp_path / "data", core_movimientos=[{}])
    with pytest.raises(ValueError, match="has changed"):
        read_table_stream(spark, updated_dir, LEDGER, str(tmp_path), batches=2)


def test_late_arriving_files_are_ingested_exactly_once(spark, awkward, tmp_path):
    lines = pq.read_table(table_path(awkward, LANDED_LINES))
    out_dir = tmp_path / "out"
    pq.write_table(
        lines.filter(pc.ends_with(lines["file_name"], ".csv")),
        table_path(str(tmp_path), LANDED_LINES),
    )
    jobs.stream_file_ingest(spark, str(tmp_path), str(out_dir))
    assert len(list_batch_commits(out_dir)) > 1
    delete_last_commit(out_dir)
    assert_matches_sql(
        jobs.stream_file_ingest(spark, awkward, str(out_dir)),
        jobs.stream_file_ingest,
        awkward,
    )


def test_every_row_passes_validation_or_is_quarantined(spark, awkward, tmp_path):
    quarantined_df = jobs.stream_quality_gate(spark, awkward, str(tmp_path)).select(
        "row_id"
    )
    passed_df = (
        spark.read.parquet(str(tmp_path / "quality_gate/tables"))
        .filter("zone = 'passed'")
        .select("row_id")
    )
    input_ids = pq.read_table(table_path(awkward, TRANSACTIONS))["row_id"].to_pylist()
    assert sorted(
        row.row_id for row in passed_df.union(quarantined_df).collect()
    ) == sorted(input_ids)


def test_lost_checkpoint_raises(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 1, 1):
        table.write(spark.range(1), batch_id)
    assert table.read().count() == 2
    with pytest.raises(RuntimeError, match="checkpoint was lost"):
        table.write(spark.range(1), 0)


@pytest.mark.parametrize(
    ("stream", "started", "compatible", "other"),
    [
        (DailyTotals, 7, 7, 8),
        (PostingMonitor, 3, 3, 2),
        (
            StructuringAlerts,
            AlertThresholds(),
            AlertThresholds(spike_deviations=9),
            AlertThresholds(structuring_days=8),
        ),
    ],
)
def test_stream_resumes_only_with_state_compatible_parameters(
    spark, tmp_path, stream, started, compatible, other
):
    for parameters in (started, compatible):
        stream(spark, str(tmp_path), parameters)
    with pytest.raises(ValueError, match="was started with"):
        stream(spark, str(tmp_path), other)

"""Tests that tables derived from a history table evaluate rows once, handle edge cases and recover from failures."""

from datetime import date
from unittest import mock

from pyspark.sql.functions import udf

from caudal.operators.versions import latest_per_key
from caudal.plans import restating
from caudal.plans.nights import CheckpointLog
from caudal.plans.restating import DerivedTable
from caudal.sources.history import HistoryTable
from caudal.sources.schemas import to_ddl
from caudal.sources.storage import read_parquet_or_empty, restate_partitions
from tests.support import get_executed_plan, make_df, stopping_at, collect_tuples

MARCH, APRIL = date(2026, 3, 1), date(2026, 4, 1)
VERSION_COLUMNS = {"id": "string", "month": "date", "batch_no": "int"}


def versions(spark, *rows: tuple):
    return make_df(spark, to_ddl(VERSION_COLUMNS), list(rows))


def with_row_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts each row Spark evaluates."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def increment_counter() -> bool:
        counter.add(1)
        return True

    return df.filter(udf(increment_counter, "boolean").asNondeterministic()()), counter


def make_latest_versions_table(spark, base_dir) -> DerivedTable:
    history = HistoryTable(
        spark, f"{base_dir}/history", VERSION_COLUMNS, "id", "batch_no"
    )
    table_path = f"{base_dir}/table"
    checkpoint_path = f"{base_dir}/progress"
    return DerivedTable(
        history,
        lambda df: latest_per_key(df, ["id"], ["batch_no"]),
        "month",
        table_path,
        checkpoint_path,
    )


def test_restate_partitions_evaluates_rows_once_and_clears_empty_partition(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    restate_partitions(
        versions(spark, ("A", MARCH, 0), ("B", APRIL, 0)), path, "month", [MARCH, APRIL]
    )
    df, row_counter = with_row_counter(versions(spark, ("B", APRIL, 0)))
    restate_partitions(df, path, "month", [MARCH, APRIL])
    assert collect_tuples(
        read_parquet_or_empty(spark, path, to_ddl(VERSION_COLUMNS))
    ) == [("B", APRIL, 0)]
    assert row_counter.value == 1


def test_first_batch_is_read_once_and_drops_rows_with_null_key_or_period(
    spark, tmp_path
):
    table = make_latest_versions_table(spark, tmp_path)
    df, row_counter = with_row_counter(
        versions(
            spark, ("A", MARCH, 0), ("", MARCH, 0), (None, MARCH, 0), ("B", None, 0)
        )
    )
    with mock.patch.object(
        HistoryTable,
        "versions_of",
        side_effect=AssertionError("searched a new history"),
    ):
        table.take_in(df, [0], {})
    assert collect_tuples(table.read()) == [("", MARCH, 0), ("A", MARCH, 0)]
    assert row_counter.value == 4


def test_uncommitted_first_batch_is_discarded_on_retry(spark, tmp_path):
    with stopping_at(CheckpointLog, "record", 1):
        make_latest_versions_table(spark, tmp_path).take_in(
            versions(spark, ("A", MARCH, 0)), [0], {}
        )
    table = make_latest_versions_table(spark, tmp_path)
    table.take_in(versions(spark), [0], {})
    assert collect_tuples(table.read()) == []


def test_changed_partitions_are_recomputed_in_one_scan_without_shuffle(
    cluster, tmp_path
):
    table = make_latest_versions_table(cluster, tmp_path)
    table.take_in(
        versions(
            cluster, ("moved", MARCH, 0), ("quiet", MARCH, 0), ("undated", MARCH, 0)
        ),
        [0],
        {},
    )
    with mock.patch.object(
        restating, "restate_partitions", wraps=restate_partitions
    ) as restate_spy:
        table.take_in(
            versions(
                cluster, ("moved", APRIL, 1), ("undated", None, 1), (None, APRIL, 1)
            ),
            [1],
            {},
        )
    assert collect_tuples(table.read()) == [("moved", APRIL, 1), ("quiet", MARCH, 0)]
    plan = get_executed_plan(restate_spy.call_args.args[0])
    assert plan.count("FileScan") == 1 and "Exchange" not in plan

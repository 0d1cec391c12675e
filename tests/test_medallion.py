"""Tests that the medallion layers are idempotent when loads are rerun, replayed or resumed."""

from datetime import date
from decimal import Decimal
from unittest import mock

import pytest

from caudal import jobs
from caudal.plans import restating
from caudal.plans.medallion import silver
from caudal.plans.medallion.nightly import MedallionTables, current_silver
from caudal.plans.medallion.publish import IncompleteLoadError
from caudal.plans.nights import CheckpointLog
from caudal.sources.catalog import Schema
from caudal.sources.history import HistoryTable
from caudal.sources.schemas import (
    BRANCHES,
    TABLE_COLUMNS,
    COUNTRIES,
    CUSTOMERS,
    KPIS,
    LANDED_LINES,
    LOANS,
    TRANSACTIONS,
)
from caudal.sources.tables import read_table, read_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    stopping_at,
    collect_tuples,
    write_tables,
)


@pytest.mark.parametrize("job", [jobs.bronze_ingest_csv, jobs.bronze_ingest_json])
def test_reloading_a_batch_date_is_idempotent(spark, awkward, tmp_path, job):
    batch_date = date(2026, 5, 3)
    assert set(
        collect_tuples(
            job(spark, awkward, str(tmp_path), night=batch_date), "batch_date"
        )
    ) == {(batch_date,)}
    job(spark, awkward, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward, str(tmp_path), night=batch_date), job, awkward
    )


@pytest.mark.parametrize(
    ("job", "cleanse", "name", "lookups"),
    [
        (jobs.silver_customers, silver.cleanse_customers, CUSTOMERS, [COUNTRIES]),
        (jobs.silver_branches, silver.cleanse_branches, BRANCHES, [COUNTRIES]),
        (
            jobs.silver_transactions,
            silver.cleanse_transactions,
            TRANSACTIONS,
            [CUSTOMERS, BRANCHES],
        ),
        (jobs.silver_loans, silver.cleanse_loans, LOANS, [CUSTOMERS]),
        (jobs.silver_kpis, silver.cleanse_kpis, KPIS, [COUNTRIES]),
    ],
)
def test_silver_and_quarantine_are_overwritten_and_cleansing_is_idempotent(
    spark, tiny, small, tmp_path, job, cleanse, name, lookups
):
    job(spark, tiny, str(tmp_path))
    job(spark, small, str(tmp_path))
    valid_df, quarantine_df = silver.read_cleansed(spark, str(tmp_path), name)
    assert spark.read.parquet(f"{tmp_path}/{name}.parquet").count() == valid_df.count()
    assert collect_tuples(
        valid_df.union(quarantine_df.drop("reasons")), "row_id"
    ) == collect_tuples(read_table(spark, small, name), "row_id")
    assert ("",) not in collect_tuples(quarantine_df, "reasons")
    recleansed_df = cleanse(valid_df, *read_tables(spark, small, *lookups))
    assert_same_rows(
        recleansed_df.filter("kept").select(*TABLE_COLUMNS[name]), valid_df
    )


def test_silver_and_quarantine_are_readable_when_empty(spark, tmp_path):
    jobs.silver_loans(spark, write_tables(tmp_path / "data"), str(tmp_path))
    assert [df.count() for df in silver.read_cleansed(spark, str(tmp_path), LOANS)] == [
        0,
        0,
    ]
    assert jobs.portfolio_risk_metrics(spark, str(tmp_path)).isEmpty()


def test_late_arriving_data_rewrites_only_affected_month_partitions(spark, tmp_path):
    def make_transaction(
        transaction_id: str, month: int | None, amount: float, load_month: int
    ) -> dict:
        dates = {
            "transaction_date": month and date(2026, month, 1),
            "load_date": date(2026, load_month, 2),
        }
        return {
            "transaction_id": transaction_id,
            "amount": amount,
            "status": "Aprobada",
            **dates,
        }

    initial_rows = [
        make_transaction("stays", 1, 1.0, 1),
        make_transaction("moves", 2, 20.0, 2),
        make_transaction("grows", 3, 300.0, 3),
    ]
    initial_rows.append(make_transaction("undated", 3, 4.0, 3))
    late_rows = [
        make_transaction("stays", 1, 1.0, 4),
        make_transaction("moves", 4, 20.0, 4),
        make_transaction("grows", 3, 350.0, 5),
    ]
    late_rows.append(make_transaction("undated", None, 4.0, 5))
    data_dir = write_tables(
        tmp_path / "data", fact_transacciones=initial_rows + late_rows
    )
    out_dir = str(tmp_path / "out")
    expected = [
        (date(2026, 1, 1), None, 1, Decimal(1), 1, Decimal(1), False),
        (date(2026, 3, 1), None, 1, Decimal(350), 2, Decimal(304), True),
        (date(2026, 4, 1), None, 1, Decimal(20), None, None, False),
    ]
    with stopping_at(restating, "restate_partitions", 2):
        jobs.gold_late_refresh(spark, data_dir, out_dir)
    january_partition = tmp_path / "out" / "gold_branch_totals" / "month=2026-01-01"
    initial_files = list(january_partition.iterdir())
    for _ in range(2):
        assert (
            collect_tuples(jobs.gold_late_refresh(spark, data_dir, out_dir)) == expected
        )
    assert CheckpointLog(spark, f"{out_dir}/gold_progress/finished_nights").batches == 2
    assert list(january_partition.iterdir()) == initial_files


def test_valid_correction_moves_row_to_new_date_and_invalid_correction_is_quarantined(
    spark, tmp_path
):
    def make_raw_line(batch_day: int, text: str) -> dict:
        return {
            "file_name": f"{batch_day}.csv",
            "batch_date": date(2026, 5, batch_day),
            "raw_line": f"{text},,,,USD,Aprobada",
        }

    lines = [
        make_raw_line(2, "T1,C,,2026-04-30,0.1"),
        make_raw_line(2, "T2,C,,2026-05-01,0.2"),
    ]
    lines += [
        make_raw_line(3, "T1,C,,2026-05-01,5"),
        make_raw_line(3, "T2,C,,2026-05-01,-9"),
        make_raw_line(3, "T3,nobody,,2026-05-01,1"),
    ]
    data_dir = write_tables(
        tmp_path / "data", raw_transacciones=lines, dim_clientes=[{"customer_id": "C"}]
    )
    out_dir = str(tmp_path / "out")

    first_run_df = jobs.nightly_medallion_run(
        spark, data_dir, out_dir, through=date(2026, 5, 2)
    )
    assert collect_tuples(first_run_df) == [
        (date(2026, 4, 30), None, 1, 1, 0.1),
        (date(2026, 5, 1), None, 1, 1, 0.2),
    ]
    expected = [(date(2026, 5, 1), None, 2, 2, 5.2)]
    assert (
        collect_tuples(jobs.nightly_medallion_run(spark, data_dir, out_dir)) == expected
    )

    layers = MedallionTables(spark, out_dir)
    layers.load(
        *read_tables(spark, data_dir, LANDED_LINES, CUSTOMERS),
        dict([min(layers.finished_nights().items())]),
    )
    assert (
        collect_tuples(jobs.nightly_medallion_run(spark, data_dir, out_dir)) == expected
    )
    assert sorted(layers.finished_nights()) == ["2026-05-02", "2026-05-03"]
    assert spark.read.parquet(layers.bronze_path).count() == 5
    assert collect_tuples(
        current_silver(layers.silver.read()), "transaction_id", "amount"
    ) == [("T1", 5), ("T2", 0.2)]
    quarantine_df = spark.read.parquet(layers.quarantine_path)
    assert collect_tuples(quarantine_df, "transaction_id", "reason") == [
        ("T2", "bad_amount"),
        ("T3", "unknown_customer"),
    ]


def test_nightly_run_resumes_after_failures_before_silver_and_gold(
    spark, awkward, tmp_path
):
    for *failure_point, nights_per_batch in [
        (HistoryTable, "replace", 1, 3),
        (restating, "restate_partitions", 2, 2),
    ]:
        with stopping_at(*failure_point):
            jobs.nightly_medallion_run(
                spark, awkward, str(tmp_path), nights_per_batch=nights_per_batch
            )
    assert_matches_sql(
        jobs.nightly_medallion_run(spark, awkward, str(tmp_path)),
        jobs.nightly_medallion_run,
        awkward,
    )


def test_publish_overwrites_stale_tables_after_a_failed_run(
    spark, tiny, awkward, tmp_path
):
    with stopping_at(Schema, "publish", 3):
        jobs.publish_gold_tables(spark, tiny, str(tmp_path), schema="republished")
    spark.sql("DROP TABLE IF EXISTS republished.dim_clientes")
    report_df = jobs.publish_gold_tables(
        spark, awkward, str(tmp_path), schema="republished"
    )
    assert_matches_sql(report_df, jobs.publish_gold_tables, awkward)
    assert (
        spark.table("republished.fact_transacciones").filter("isnan(amount)").isEmpty()
    )


def test_publish_raises_on_incomplete_load(spark, awkward, tmp_path):
    drop_rows_patch = mock.patch.object(
        Schema, "publish", lambda _, name, df: df.limit(3) if name == LOANS else df
    )
    with drop_rows_patch, pytest.raises(IncompleteLoadError, match=LOANS):
        jobs.publish_gold_tables(spark, awkward, str(tmp_path), schema="lossy")


@pytest.mark.parametrize(
    "job", [jobs.publish_gold_tables, jobs.build_bank_dataset, jobs.silver_kpis]
)
def test_input_tables_are_never_overwritten(spark, tmp_path, job):
    with pytest.raises(ValueError, match="holds the input tables"):
        job(spark, write_tables(tmp_path), f"file:{tmp_path}/./")

"""Nights and files that arrive in parts lose nothing and double nothing. The records are made up for the test."""

import json
from datetime import date
from pathlib import Path

import pytest

from caudal import jobs
from caudal.plans import restating
from caudal.plans.medallion.nightly import MedallionTables
from caudal.plans.medallion.warehouse import Warehouse
from caudal.sources.landing import write_ordered_landing_files, read_numbered_lines
from caudal.sources.records import CSV, CSV_HEADER, has_format
from caudal.sources.schemas import LANDED_LINES, TRANSACTIONS
from caudal.sources.tables import read_table
from tests.support import make_session, stopping_at, table, collect_tuples, write_tables

DAY, NIGHT = date(2026, 5, 1), date(2026, 5, 2)
CUSTOMER = [{"customer_id": "C"}]


def record(transaction_id: str, amount: object, status: str = "Aprobada") -> str:
    return f"{transaction_id},C,,{DAY},{amount},,,,,{status}"


def make_landed_line(raw_line: str, file_name: str = "a.csv") -> dict:
    return {"file_name": file_name, "batch_date": NIGHT, "raw_line": raw_line}


def make_transaction(
    transaction_id: str, amount: float, status: str = "Aprobada"
) -> dict:
    defaults = {"customer_id": "C", "transaction_date": DAY, "load_date": NIGHT}
    return {
        "transaction_id": transaction_id,
        "amount": amount,
        "status": status,
        **defaults,
    }


def write_landing_file(
    landing_dir: Path, batch_day: int, file_name: str, *lines: str
) -> None:
    partition_dir = landing_dir / f"batch_date={date(2026, 5, batch_day)}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / file_name).write_text("\n".join(lines))


@pytest.mark.parametrize(
    ("job", "feed", "rows", "columns", "expected"),
    [
        (
            jobs.stream_file_ingest,
            LANDED_LINES,
            [
                make_landed_line(record("T1", 10)),
                make_landed_line(record("T1", 10)),
                make_landed_line("cut off"),
            ],
            ["well_formed", "malformed", "total_amount"],
            [(2, 1, 20)],
        ),
        (
            jobs.nightly_medallion_run,
            LANDED_LINES,
            [
                make_landed_line(record("T1", 10)),
                make_landed_line(record("T2", 5), "b.csv"),
                make_landed_line(record("T1", 1)),
            ],
            ["transactions", "approved_amount"],
            [(2, 6)],
        ),
        (
            jobs.gold_late_refresh,
            TRANSACTIONS,
            [
                make_transaction("T1", 10),
                make_transaction("T2", 5),
                make_transaction("T1", 1) | {"load_date": date(2026, 1, 1)},
            ],
            ["transactions", "approved_amount"],
            [(2, 6)],
        ),
        (
            jobs.loan_book_upsert,
            "cambios_cartera",
            [
                {
                    "op": "I",
                    "loan_id": loan_id,
                    "effective_date": DAY,
                    "batch_date": NIGHT,
                }
                for loan_id in "AB"
            ],
            ["loan_id"],
            [("A",), ("B",)],
        ),
    ],
)
def test_batch_delivered_in_two_parts_is_processed_exactly_once(
    spark, tmp_path, job, feed, rows, columns, expected
):
    def run_job(delivered_rows: list[dict]) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / "data", dim_clientes=CUSTOMER, **{feed: delivered_rows}
        )
        return collect_tuples(job(spark, data_dir, str(tmp_path / "out")), *columns)

    assert run_job(rows[:1]) != expected
    assert run_job(rows) == run_job(rows) == expected


def test_landing_files_to_gold_end_to_end(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    data_dir = write_tables(tmp_path / "data", dim_clientes=CUSTOMER)

    def run_job(job, *columns: str) -> list[tuple]:
        return collect_tuples(
            job(spark, data_dir, str(tmp_path), landing_dir=str(landing_dir)), *columns
        )

    write_landing_file(
        landing_dir, 2, "b.csv", CSV_HEADER, record("T1", 1), record("T1", 2)
    )
    assert run_job(jobs.nightly_medallion_run) == [(DAY, None, 1, 1, 2)]
    write_landing_file(
        landing_dir, 2, "a.csv", record("T1", 9), record("T2", 5), record("T3", 10**30)
    )
    assert run_job(jobs.nightly_medallion_run) == [(DAY, None, 2, 2, 7)]
    quarantine_df = spark.read.parquet(
        MedallionTables(spark, str(tmp_path)).quarantine_path
    )
    assert collect_tuples(quarantine_df, "transaction_id", "reason") == [
        ("T3", "oversized_amount")
    ]
    assert run_job(jobs.stream_file_ingest, "file_name", "well_formed") == [
        ("a.csv", 3),
        ("b.csv", 2),
    ]
    assert len(run_job(jobs.bronze_ingest_csv)) == 5


def test_line_order_is_preserved_across_part_files_and_input_splits(spark, tmp_path):
    conf = {
        "spark.sql.files.maxPartitionBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = make_session(spark, conf)
    lines = [
        make_landed_line(str(line_id)) | {"line_id": line_id}
        for line_id in range(5_000, 0, -1)
    ]
    write_ordered_landing_files(table(session, LANDED_LINES, lines), str(tmp_path))
    numbered_df = read_numbered_lines(
        session, str(tmp_path), has_format(CSV), ["file_name"]
    )
    assert collect_tuples(numbered_df, "line_id", "raw_line") == [
        (line_id, str(line_id)) for line_id in range(1, 5_001)
    ]


def test_warehouse_handles_out_of_order_files_appends_and_crash_recovery(
    spark, tmp_path
):
    initial_rows = [
        make_transaction("same", 1),
        make_transaction("pending", 9),
        make_transaction("pending", 2, "Pendiente"),
        make_transaction("old", 3),
    ]
    data_dir = write_tables(
        tmp_path / "data", dim_clientes=CUSTOMER, fact_transacciones=initial_rows
    )
    landing_dir = tmp_path / "landing"
    out_dir = str(tmp_path / "out")

    def run_job() -> list[tuple]:
        result_df = jobs.landing_to_warehouse(
            spark, data_dir, out_dir, landing_dir=str(landing_dir)
        )
        return collect_tuples(
            result_df, "transaction_id", "amount", "status", "source_file", "outcome"
        )

    write_landing_file(
        landing_dir, 3, "a.csv", record("new", 4), record("pending", 2, "Apro")
    )
    write_landing_file(landing_dir, 3, "b.jsonl", '{"transaction_id": "sa')
    assert ("pending", 2, "Apro", "a.csv", "updated") in run_job()

    write_landing_file(
        landing_dir,
        3,
        "a.csv",
        record("new", 4),
        record("pending", 2),
        record("new", 5),
        record("old", -1),
    )
    write_landing_file(
        landing_dir, 3, "b.jsonl", json.dumps(make_transaction("same", 1), default=str)
    )
    write_landing_file(landing_dir, 2, "z.csv", record("new", 6))
    with stopping_at(restating, "restate_partitions", 1):
        run_job()
    assert run_job() == [
        ("new", 5, "Aprobada", "a.csv", "inserted"),
        ("old", 3, "Aprobada", None, "untouched"),
        ("pending", 2, "Aprobada", "a.csv", "updated"),
        ("same", 1, "Aprobada", "b.jsonl", "confirmed"),
    ]
    quarantine_df = spark.read.parquet(Warehouse(spark, out_dir).quarantine_path)
    assert collect_tuples(quarantine_df, "file_name", "reason") == [
        ("a.csv", "bad_amount")
    ]
    assert collect_tuples(read_table(spark, out_dir, TRANSACTIONS), "amount") == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]


@pytest.mark.parametrize(
    ("job", "column", "stops"),
    [
        (jobs.landing_to_warehouse, "amount", False),
        (jobs.nightly_medallion_run, "approved_amount", True),
        (jobs.stream_file_ingest, "total_amount", False),
    ],
)
def test_partial_line_is_retracted_if_malformed_once_complete(
    spark, tmp_path, job, column, stops
):
    landing_dir = tmp_path / "landing"
    data_dir = write_tables(tmp_path / "data", dim_clientes=CUSTOMER)
    partial_line = record("T1", 999).replace(str(DAY), "2026-01-01")

    def run_and_sum_amounts() -> float:
        rows = collect_tuples(
            job(spark, data_dir, str(tmp_path / "out"), landing_dir=str(landing_dir)),
            column,
        )
        return sum(amount for (amount,) in rows)

    write_landing_file(landing_dir, 2, "a.csv", record("T1", 10))
    write_landing_file(landing_dir, 3, "b.csv", partial_line)
    assert run_and_sum_amounts() >= 999
    write_landing_file(landing_dir, 3, "b.csv", f"{partial_line},eleventh")
    if stops:
        with stopping_at(restating, "restate_partitions", 1):
            run_and_sum_amounts()
    assert run_and_sum_amounts() == 10


def test_appended_lines_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"

    def run_job(out_dir: str) -> list[tuple]:
        return collect_tuples(
            jobs.stream_file_ingest(
                spark,
                "",
                str(tmp_path / out_dir),
                landing_dir=str(landing_dir),
                batches=1,
            )
        )

    write_landing_file(landing_dir, 2, "a.csv", CSV_HEADER, record("T1", 10), "T2,C,")
    assert run_job("resumed") == [("a.csv", 1, 1, 10)]
    write_landing_file(
        landing_dir,
        2,
        "a.csv",
        CSV_HEADER,
        record("T1", 10),
        record("T2", 5),
        record("T1", 10),
        record("T1", 10),
    )
    assert (
        run_job("resumed")
        == run_job("resumed")
        == run_job("fresh")
        == [("a.csv", 4, 0, 35)]
    )


def test_warehouse_rewrites_only_affected_month_partitions(spark, tmp_path):
    initial_rows = [
        make_transaction(transaction_id, 1) | {"load_date": date(2026, month, 1)}
        for transaction_id, month in [("quiet", 1), ("moved", 2)]
    ]
    data_dir = write_tables(
        tmp_path / "data", dim_clientes=CUSTOMER, fact_transacciones=initial_rows
    )
    landing_dir = tmp_path / "landing"
    out_dir = tmp_path / "out"

    def run_and_list_january_files() -> list[Path]:
        jobs.landing_to_warehouse(
            spark, data_dir, str(out_dir), landing_dir=str(landing_dir)
        )
        return list(
            out_dir.glob(f"{TRANSACTIONS}.parquet/load_month=2026-01-01/*.parquet")
        )

    files_before = run_and_list_january_files()
    write_landing_file(landing_dir, 2, "a.csv", record("moved", 2))
    assert run_and_list_january_files() == files_before != []
    stored_df = read_table(spark, str(out_dir), TRANSACTIONS)
    assert [
        row[1:]
        for row in collect_tuples(stored_df, "row_id", "transaction_id", "amount")
    ] == [("quiet", 1), ("moved", 2)]

"""Folders of Parquet deliveries and of JSON catalogues. The files and their damage are made up for the test."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from caudal import jobs
from caudal.plans.medallion.parquet_bronze import ParquetBronze
from caudal.plans.nights import CheckpointLog
from caudal.plans.training import catalogue_files
from caudal.plans.training.catalogue_files import CatalogueTable
from tests.support import collect_dicts, stopping_at, collect_tuples

DAY = date(2026, 5, 1)


def write_input_file(path: Path, **columns: list) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path, row_group_size=5_000)
    return path


def test_schema_drift_preserves_all_rows(spark, tmp_path):
    landing_dir = tmp_path / "landing [1]"
    out_dir = str(tmp_path / "out")
    write_input_file(
        landing_dir / "007" / "a.parquet",
        row_id=[1],
        amount=[1.5],
        transaction_date=[DAY],
        channel=["App"],
    )
    string_columns = {"amount": ["N/D", "7"], "transaction_date": [str(DAY), "ayer"]}
    write_input_file(
        landing_dir / "007" / "b +%[x].parquet", ROW_ID=[2.0, 2.5], **string_columns
    )
    assert jobs.bronze_ingest_parquet(spark, str(landing_dir), out_dir).count() == 3

    write_input_file(
        landing_dir / "mayo=2" / "deep" / "c.parquet",
        row_id=[3],
        delivery=["express"],
        **{"fee.rate": [0.5]},
    )
    write_input_file(
        landing_dir / "zeta" / "d.parquet",
        row_id=[4, 5],
        amount=[[1], None],
        **{"Fee.Rate": ["0.25", "alta"]},
    )
    with stopping_at(CheckpointLog, "record", 1):
        jobs.bronze_ingest_parquet(
            spark, str(landing_dir), out_dir, deliveries_per_batch=1
        )
    jobs.bronze_ingest_parquet(spark, str(landing_dir), out_dir, again=["007"])

    bronze = ParquetBronze(spark, out_dir)
    assert bronze.quarantine().isEmpty()
    stored_rows = [
        {name: value for name, value in row.items() if value}
        for row in collect_dicts(bronze.read().orderBy("row_id"))
    ]
    source_b = {"delivery": "007", "file_name": "b +%[x].parquet"}
    source_d = {"delivery": "zeta", "file_name": "d.parquet"}
    assert stored_rows == [
        source_b
        | {"amount": 7, "unparsed": [("row_id", "2.5"), ("transaction_date", "ayer")]},
        source_b
        | {
            "file_name": "a.parquet",
            "row_id": 1,
            "amount": 1.5,
            "transaction_date": DAY,
            "channel": "App",
        },
        source_b
        | {"row_id": 2, "transaction_date": DAY, "unparsed": [("amount", "N/D")]},
        {
            "delivery": "mayo=2",
            "file_name": "deep/c.parquet",
            "row_id": 3,
            "sent_delivery": "express",
            "fee.rate": 0.5,
        },
        source_d | {"row_id": 4, "fee.rate": 0.25, "unparsed": [("amount", "[1]")]},
        source_d | {"row_id": 5, "unparsed": [("fee.rate", "alta")]},
    ]


def test_corrupt_files_are_quarantined_until_redelivered(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    out_dir = str(tmp_path / "out")
    write_input_file(
        landing_dir / "a" / "no rows.parquet", row_id=pa.array([], pa.int64())
    )
    corrupt_path = write_input_file(
        landing_dir / "a" / "damaged.parquet", row_id=list(range(10_000))
    )
    content = corrupt_path.read_bytes()
    page_offset = (
        pq.read_metadata(corrupt_path).row_group(1).column(0).dictionary_page_offset
    )
    corrupt_path.write_bytes(
        content[:page_offset] + b"\xff" * 64 + content[page_offset + 64 :]
    )
    (landing_dir / "b").mkdir()
    (landing_dir / "b" / "cut off.parquet").write_bytes(content[:999])
    (landing_dir / "b" / "empty.parquet").touch()

    def run_ingest() -> tuple[int, list[tuple]]:
        loaded_df = jobs.bronze_ingest_parquet(spark, str(landing_dir), out_dir).filter(
            "corrupt_file IS NULL"
        )
        return loaded_df.count(), collect_tuples(
            ParquetBronze(spark, out_dir).quarantine()
        )

    footer_errors = [
        ("b", name, "no readable Parquet footer")
        for name in ("cut off.parquet", "empty.parquet")
    ]
    assert run_ingest() == (
        5_000,
        [
            ("a", "damaged.parquet", "only 5000 of 10000 rows could be read"),
            *footer_errors,
        ],
    )
    corrupt_path.write_bytes(content)
    assert run_ingest() == run_ingest() == (10_000, footer_errors)


def test_row_groups_after_a_corrupt_row_group_are_loaded(spark, tmp_path):
    landing_dir = tmp_path / "landing [1]"
    out_dir = str(tmp_path / "out")
    write_input_file(landing_dir / "a" / "sound.parquet", row_id=[-1])
    write_input_file(landing_dir / "b" / "sound.parquet", row_id=[-2])
    for name, row_count, corrupt_groups in [
        ("a/deep/two holes.parquet", 20_001, (0, 3)),
        ("b/one group.parquet", 99, (0,)),
    ]:
        path = write_input_file(
            landing_dir / name,
            row_id=list(range(row_count)),
            amount=["1.5"] * row_count,
            fee=[2] * row_count,
        )
        content = bytearray(path.read_bytes())
        for offset in (
            pq.read_metadata(path).row_group(group).column(0).dictionary_page_offset
            for group in corrupt_groups
        ):
            content[offset : offset + 64] = b"\xff" * 64
        path.write_bytes(content)

    loaded_df = jobs.bronze_ingest_parquet(spark, str(landing_dir), out_dir).filter(
        "corrupt_file IS NULL"
    )
    recovered_rows = [
        ("a", row_id, 1.5, 2) for row_id in [*range(5_000, 15_000), 20_000]
    ]
    expected = [("a", -1, None, None), *recovered_rows, ("b", -2, None, None)]
    assert collect_tuples(loaded_df, "delivery", "row_id", "amount", "fee") == expected
    assert collect_tuples(ParquetBronze(spark, out_dir).quarantine()) == [
        ("a", "deep/two holes.parquet", "only 10001 of 20001 rows could be read"),
        ("b", "one group.parquet", "only 0 of 99 rows could be read"),
    ]


def make_catalogue_json(*step_ids: str) -> str:
    return json.dumps(
        {"tracks": [{"id": "t", "steps": [{"id": step_id} for step_id in step_ids]}]},
        indent=2,
    )


def test_every_catalogue_file_is_loaded_or_reported(spark, tmp_path):
    steps = [
        {
            "id": "s",
            "stepNumber": 7,
            "title": "Añadir 😀",
            "tips": ["a", None],
            "extra": 1,
        },
        {"prompt": "a\nb"},
    ]
    valid_json = json.dumps(
        {"tracks": [{"id": "t", "steps": steps}, {"id": "t", "steps": []}]}, indent=1
    ).encode()
    malformed_files = {
        "empty": b"",
        "blank": b" \n",
        "cut": valid_json[:-1],
        "two": valid_json + valid_json,
        "latin": b'{"tracks": "\xf1"}',
    }
    files_without_tracks = {
        "list": b"[1]",
        "null": b"null",
        "none": b'{"tracks": []}',
        "object": b'{"tracks": {"id": "t"}}',
    }
    (tmp_path / "docs" / "sub").mkdir(parents=True)
    for name, content in {
        "sub/ñ +%.json": valid_json,
        **malformed_files,
        **files_without_tracks,
    }.items():
        (tmp_path / "docs" / name).write_bytes(content)

    rows = collect_tuples(
        jobs.track_files_ingest(spark, str(tmp_path / "docs"), str(tmp_path / "out"))
    )
    expected_errors = {
        **dict.fromkeys(malformed_files, "broken"),
        **dict.fromkeys(files_without_tracks, "no_tracks"),
    }
    assert [row for row in rows if row[1] != "loaded"] == [
        (*row, *[None] * 9) for row in sorted(expected_errors.items())
    ]
    assert [row[2:] for row in rows if row[:2] == ("sub/ñ +%.json", "loaded")] == [
        (1, "t", 1, "s", 7, "Añadir 😀", None, None, 2),
        (1, "t", 2, None, None, None, "a\nb", None, 0),
        (2, "t", *[None] * 7),
    ]


def test_catalogue_ingest_is_idempotent_and_reloads_changed_files(spark, tmp_path):
    docs_dir = tmp_path / "docs"
    out_dir = str(tmp_path / "out")
    docs_dir.mkdir()

    def run_ingest() -> list[tuple]:
        return collect_tuples(
            jobs.track_files_ingest(spark, str(docs_dir), out_dir),
            "file_name",
            "step_id",
        )

    (docs_dir / "a").write_text(make_catalogue_json("1"))
    (docs_dir / "b").write_text(make_catalogue_json("2", "3")[:30])
    assert run_ingest() == [("a", "1"), ("b", None)]
    (docs_dir / "b").write_text(make_catalogue_json("2", "3"))
    with stopping_at(catalogue_files, "replace_table", 2):
        run_ingest()
    assert run_ingest() == run_ingest() == [("a", "1"), ("b", "2"), ("b", "3")]
    assert collect_tuples(
        CatalogueTable(spark, out_dir).files(), "outcome", "load_no"
    ) == [("loaded", 0), ("loaded", 1)]
    assert spark.read.parquet(f"{out_dir}/catalogue_steps").count() == 4

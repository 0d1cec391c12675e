"""Ingest transaction files into the bronze layer as they land.

Spark's file source reads each file once and would miss data appended later. New content in landed files is therefore
first appended to a staging folder, which the stream reads. Bronze is append-only: a line that was read while partially
written is retracted by a compensating row with negative ``copies``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from caudal.functions.money import to_cents, from_cents
from caudal.functions.values import sum_columns, sum_or_zero
from caudal.operators.combine import lookup, union_by_name
from caudal.plans.nights import (
    CheckpointLog,
    find_changed_nights,
    is_in_nights,
    compute_night_fingerprints,
)
from caudal.sources.files import HadoopFolder
from caudal.sources.landing import list_landed_files, read_landed_lines
from caudal.sources.records import CSV_HEADER, parse_lines
from caudal.sources.schemas import LANDED_LINES
from caudal.sources.storage import (
    materialize,
    resolve_output_folder,
    read_parquet_or_empty,
)
from caudal.sources.tables import read_table
from caudal.streaming.feeds import (
    DEFAULT_BATCHES,
    run_available_now,
    read_parquet_stream,
    write_feed_files,
)
from caudal.streaming.sinks import QUARANTINE, ZonedSink

BRONZE = "bronze"
_FILE_KEY = ["batch_date", "file_name"]


def build_bronze_sink(lines: DataFrame, folder: str) -> ZonedSink:
    """Build a sink that parses landed lines into typed bronze records and quarantines malformed lines."""
    records = parse_lines(lines.filter(col("raw_line") != CSV_HEADER))
    zone = when(col("corrupt_record").isNull(), BRONZE).otherwise(QUARANTINE)
    return ZonedSink(records.withColumn("zone", zone), folder)


def compute_file_control_totals(records: DataFrame) -> DataFrame:
    """Return each file's well-formed and malformed line counts and total amount, for reconciliation with the sender."""
    copies = col("copies")
    is_well_formed = col("corrupt_record").isNull()
    totals = records.groupBy("file_name").agg(
        sum_or_zero(when(is_well_formed, copies)).alias("well_formed"),
        sum_or_zero(when(~is_well_formed, copies)).alias("malformed"),
        from_cents(sum_or_zero(copies * to_cents("amount"))).alias("total_amount"),
    )
    return totals.filter(col("well_formed") + col("malformed") > 0)


def _append_new_lines(lines: DataFrame, path: str, batches: int) -> None:
    """Append lines not yet staged at ``path``. Only batch dates whose fingerprints differ are compared."""
    staged = read_parquet_or_empty(lines.sparkSession, path, lines.schema)
    if changed_nights := find_changed_nights(
        compute_night_fingerprints(lines, ["line_id"]),
        compute_night_fingerprints(staged, ["line_id"]),
    ):
        staged_ids = staged.filter(is_in_nights(changed_nights)).select("line_id")
        new_lines = lookup(
            lines.filter(is_in_nights(changed_nights)),
            staged_ids,
            ["line_id"],
            "left_anti",
        )
        write_feed_files(
            new_lines,
            sum(row_count for row_count, _ in changed_nights.values()),
            path,
            batches,
            "append",
        )


def _append_file_changes(
    lines: DataFrame, files: DataFrame, path: str, batches: int
) -> None:
    """Append all lines of new files and the delta of staged files. Only batch dates whose file sizes changed are read."""
    checkpoint_log = CheckpointLog(lines.sparkSession, f"{path}_progress")
    if changed_nights := find_changed_nights(
        compute_night_fingerprints(files, ["file_name", "bytes"]),
        checkpoint_log.finished,
    ):
        landed = lines.filter(is_in_nights(changed_nights))
        staged = read_parquet_or_empty(lines.sparkSession, path, lines.schema).filter(
            is_in_nights(changed_nights)
        )
        staged_files = materialize(staged.select(*_FILE_KEY).distinct())
        signed_lines = union_by_name(
            [
                lookup(landed, staged_files, _FILE_KEY, "left_semi"),
                staged.withColumn("copies", -col("copies")),
            ]
        )
        delta = (
            signed_lines.groupBy(*_FILE_KEY, "raw_line")
            .agg(*sum_columns("copies"))
            .filter(col("copies") != 0)
        )
        changes = union_by_name(
            [lookup(landed, staged_files, _FILE_KEY, "left_anti"), delta]
        )
        write_feed_files(changes, landed.count(), path, batches, "append")
        checkpoint_log.record(changed_nights)


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Ingest each landed line exactly once and return control totals for the written records.

    Lines are read from the source files in ``landing_dir`` if it is given, otherwise from the landed lines table. In
    both cases a file may still be growing.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/file_ingest"
    staging_path = f"{folder}/deliveries"
    lines = (
        read_landed_lines(spark, landing_dir)
        if landing_dir
        else read_table(spark, data_dir, LANDED_LINES)
    )
    lines = lines.withColumn("copies", lit(1).cast("long"))
    if landing_dir:
        _append_file_changes(
            lines, list_landed_files(spark, landing_dir), staging_path, batches
        )
    else:
        _append_new_lines(lines, staging_path, batches)
    if not HadoopFolder(spark, staging_path).exists():
        return compute_file_control_totals(parse_lines(lines))
    bronze_sink = build_bronze_sink(
        read_parquet_stream(spark, staging_path, lines.schema, batches), folder
    )
    run_available_now(bronze_sink.writer())
    return compute_file_control_totals(bronze_sink.read())

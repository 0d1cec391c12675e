"""Helpers for reading tables as file streams and running queries with the available-now trigger."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from caudal.sources.files import UNLIMITED_FILE_AGE, HadoopFolder
from caudal.sources.tables import count_input_files, read_table, table_path

DEFAULT_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
MAX_ROWS_PER_FILE = 250_000
_SOURCE_MARKER = "_cut_from"


def files_per_batch(file_count: int, batches: int) -> int:
    """Return the files per trigger needed to process a backlog in ``batches`` micro-batches, up to ``MAX_FILES_PER_BATCH``."""
    return max(1, min(math.ceil(file_count / batches), MAX_FILES_PER_BATCH))


def write_feed_files(
    df: DataFrame, row_count: int, path: str, batches: int, mode: str
) -> None:
    """Write ``df``, of about ``row_count`` rows, as files small enough to stream in ``batches`` micro-batches."""
    rows_per_file = min(math.ceil(row_count / batches), MAX_ROWS_PER_FILE)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path, mode=mode)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batches: int
) -> DataFrame:
    """Read a folder of Parquet files as a stream, including files added later."""
    file_count = count_input_files(spark.read.schema(schema).parquet(path))
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch(file_count, batches)
    )
    return (
        reader.option("maxFileAge", UNLIMITED_FILE_AGE)
        .parquet(path)
        .select(*schema.names)
    )


def _split_into_feed_files(
    df: DataFrame, source_path: str, staging_path: str, batches: int
) -> str:
    staging_folder = HadoopFolder(df.sparkSession, staging_path)
    source_stamp = HadoopFolder(df.sparkSession, source_path).stamp()
    if not staging_folder.exists(_SOURCE_MARKER):
        write_feed_files(df, df.count(), staging_path, batches, "overwrite")
        staging_folder.create_text(_SOURCE_MARKER, source_stamp)
    elif staging_folder.read_text(_SOURCE_MARKER) != source_stamp:
        raise ValueError(
            f"{source_path} has changed since its stream began; a table that grows must be a folder"
        )
    return staging_path


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    folder: str,
    batches: int,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read the given ``columns`` of a table as a file stream.

    A table stored as a folder is streamed in place, so files added later are picked up. A single-file table
    would arrive in one micro-batch, so it is first split into staging files under ``folder``, once and in parallel.
    """
    path = table_path(data_dir, table)
    df = read_table(spark, data_dir, table).select(*columns)
    if not HadoopFolder(spark, path).is_folder():
        path = _split_into_feed_files(df, path, f"{folder}/deliveries/{table}", batches)
    return read_parquet_stream(spark, path, df.schema, batches)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data in micro-batches, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

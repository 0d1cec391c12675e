"""Reading and writing the landing zone, where transaction files arrive as text.

A landing zone has one of two layouts. Upstream systems deliver plain files as ``batch_date=<date>/<name>``. Lines
exported from a table go to ``batch_date=<date>/file_name=<name>/<parts>``, where each logical file is a folder of
part files, so that a very large file can be written by many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from caudal.operators.numbering import with_row_number
from caudal.sources.files import HadoopFolder
from caudal.sources.tables import empty_dataframe

_FILE_SCHEMA = "batch_date date, file_name string"
_LINES_SCHEMA = f"raw_line string, {_FILE_SCHEMA}"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def write_landing_files(lines: DataFrame, landing_dir: str) -> None:
    """Write lines to the landing zone, partitioned by batch date and file name. Rewriting a file overwrites it."""
    line = col("raw_line")
    # Readers strip a byte order mark at the start of a part file, so prepend an empty line to preserve it.
    text = when(line.startswith(_BYTE_ORDER_MARK), concat(lit("\n"), line)).otherwise(
        line
    )
    writer = lines.select(text.alias("raw_line"), "batch_date", "file_name").write
    writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch_date", "file_name").text(landing_dir, lineSep="\n")


def write_ordered_landing_files(lines: DataFrame, landing_dir: str) -> None:
    """Write landing files with their lines sorted by ``line_id``, both within and across part files."""
    sort_columns = ["batch_date", "file_name", "line_id"]
    write_landing_files(
        lines.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns),
        landing_dir,
    )


def _get_first_entry(spark: SparkSession, landing_dir: str) -> str:
    fs = HadoopFolder(spark, landing_dir)
    return next((name for batch_dir in fs.names() for name in fs.names(batch_dir)), "")


def _read_landing_zone(
    spark: SparkSession, source_format: str, landing_dir: str, content_ddl: str
) -> DataFrame:
    """Read the landing zone in either layout, returning the ``content_ddl`` columns, ``batch_date`` and ``file_name``."""
    reader = spark.read.format(source_format)
    if _get_first_entry(spark, landing_dir).startswith("file_name="):
        return reader.schema(f"{content_ddl}, {_FILE_SCHEMA}").load(
            landing_dir, lineSep="\n"
        )
    # Spark URL-encodes the name but leaves plus signs literal, so escape them before decoding.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return (
        reader.schema(f"{content_ddl}, batch_date date")
        .load(landing_dir)
        .withColumn("file_name", file_name)
    )


def _read_raw_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _read_landing_zone(spark, "text", landing_dir, "raw_line string")


def read_landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read every landed line with its ``batch_date`` and ``file_name``. Filters on those columns prune whole files."""
    if not _get_first_entry(spark, landing_dir):
        return empty_dataframe(spark, StructType.fromDDL(_LINES_SCHEMA))
    return _read_raw_lines(spark, landing_dir)


def list_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the ``batch_date``, ``file_name`` and size in ``bytes`` of every file, without reading its content."""
    if not _get_first_entry(spark, landing_dir):
        return empty_dataframe(
            spark, StructType.fromDDL(f"{_FILE_SCHEMA}, bytes bigint")
        )
    part_files_df = _read_landing_zone(
        spark, "binaryFile", landing_dir, _BINARY_FILE_SCHEMA
    )
    return part_files_df.groupBy("batch_date", "file_name").agg(
        F.sum("length").alias("bytes")
    )


def read_numbered_lines(
    spark: SparkSession,
    landing_dir: str,
    file_filter: Column,
    partition_by: Sequence[str],
) -> DataFrame:
    """Read files matching ``file_filter`` and assign ``line_id`` within ``partition_by``, in file and line order."""
    position = struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line"),
    )
    lines_df = (
        _read_raw_lines(spark, landing_dir)
        .filter(file_filter)
        .withColumn("place", position)
    )
    return with_row_number(
        lines_df, "line_id", [struct("file_name", "place")], partition_by
    ).drop("place")

"""Reading a folder into a DataFrame with one row per file."""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    lit,
    replace,
    size,
    split,
    timestamp_micros,
    unix_micros,
    url_decode,
)

from caudal.operators.combine import union_by_name
from caudal.sources.files import HadoopFolder


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def relative_file_path(
    spark: SparkSession, folder: str, url: Column | str = "_metadata.file_path"
) -> Column:
    """Convert a file URL reported by Spark to a path relative to the ancestor ``folder``."""
    depth = sum(map(bool, HadoopFolder(spark, folder).address().split("/")))
    segments = array_remove(split(url, "/"), "")
    relative_path = array_join(F.slice(segments, depth + 1, size(segments)), "/")
    # A plus sign is literal in a URL path, so escape it to keep it from being decoded as a space.
    return url_decode(replace(relative_path, lit("+"), lit("%2B")))


def read_binary_files(
    spark: SparkSession, folder: str, modified_from: int | None = None
) -> DataFrame:
    """Read files recursively, returning the relative ``file_name``, ``bytes``, ``modified`` (microseconds) and ``content``.

    A file is only opened if its content is selected. Files modified before ``modified_from`` are skipped, as are
    hidden files, whose names start with ``_`` or ``.``. Spark's scans also skip empty files, so these are added
    from the file listing with a null modification time.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(literal_path(folder))
    )
    file_name = relative_file_path(spark, folder).alias("file_name")
    urls_df = spark.createDataFrame(
        pa.table({"url": pa.array(files_df.inputFiles(), pa.string())})
    )
    listing_df = urls_df.select(
        relative_file_path(spark, folder, "url").alias("file_name")
    )
    empty_files_df = listing_df.join(
        files_df.filter(col("length") > 0).select(file_name), "file_name", "left_anti"
    )
    if modified_from is not None:
        files_df = files_df.filter(
            col("modificationTime") >= timestamp_micros(lit(modified_from))
        )
    modified = unix_micros("modificationTime").alias("modified")
    non_empty_df = files_df.filter(col("length") > 0).select(
        file_name, col("length").alias("bytes"), modified, "content"
    )
    return union_by_name(
        [
            non_empty_df,
            empty_files_df.withColumns({"bytes": lit(0), "content": lit(b"")}),
        ]
    )

"""Reading Parquet files that have schema drift and may be corrupt."""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, create_map, floor, lit, map_filter, when
from pyspark.sql.types import (
    AtomicType,
    DataType,
    IntegralType,
    StructField,
    StructType,
)

from caudal.functions.values import quoted
from caudal.session import clone_session
from caudal.sources.files import HadoopFolder
from caudal.sources.folders import literal_path
from caudal.sources.storage import (
    read_parquet_or_empty,
    replace_table,
    new_scratch_path,
)

MAX_SPLITS_PER_FILE = 10_000

# A corrupt split returns the rows before the corruption instead of failing. ``read_footer_row_counts`` reveals any loss.
_IGNORE_CORRUPT_OPTIONS = {
    "ignoreCorruptFiles": "true",
    "parquet.page.verify-checksum.enabled": "true",
}
_SCHEMA_INFERENCE_ERROR = "UNABLE_TO_INFER_SCHEMA"
_SCHEMA_MERGE_ERRORS = ("CANNOT_MERGE", "PARQUET_TYPE", "COLUMN_ALREADY_EXISTS")


class SchemaGroup(NamedTuple):
    """Files with compatible schemas, their merged schema, and an optional override of the session's split size."""

    schema: StructType
    paths: list[str]
    split_bytes: int | None = None

    def read(self, spark: SparkSession, *columns: Column) -> DataFrame:
        """Read ``columns`` from the files.

        Split size is a session setting, so an override is read in a cloned session and passed back via a scratch table.
        """
        if self.split_bytes:
            split_session = clone_session(
                spark, {"spark.sql.files.maxPartitionBytes": self.split_bytes}
            )
            df = self._replace(split_bytes=None).read(split_session, *columns)
            path = new_scratch_path(spark)
            return read_parquet_or_empty(spark, path, replace_table(df, path).schema)
        reader = spark.read.schema(self.schema).options(**_IGNORE_CORRUPT_OPTIONS)
        return reader.parquet(*map(literal_path, self.paths)).select(*columns)


def get_row_group_split_size(spark: SparkSession, path: str) -> int | None:
    """Return a split size that isolates corruption to one row group, or None if the file has fewer than two.

    Spark skips the rest of a corrupt split, and a row group belongs to the split that contains its midpoint. Only row
    groups closer together than about the file size divided by ``MAX_SPLITS_PER_FILE`` may still share a split. The size
    is a power of two, so that any number of files can be read in a few scans.
    """
    midpoints = HadoopFolder(spark, path).row_group_middles()
    if len(midpoints) < 2:
        return None
    min_gap = min(current - previous for previous, current in pairwise(midpoints))
    return 2 ** (
        max(min_gap, 2 * midpoints[-1] // MAX_SPLITS_PER_FILE, 1).bit_length() - 1
    )


def group_files_by_schema(spark: SparkSession, paths: list[str]) -> list[SchemaGroup]:
    """Group files by compatible schema, reading their footers on the executors.

    Files that differ only by added or missing columns share a group. On a type conflict the list is bisected, so an
    upstream type change costs a few more footer scans. A file with no inferable schema is omitted or yields no rows.
    """
    try:
        merged_df = spark.read.options(
            mergeSchema="true", **_IGNORE_CORRUPT_OPTIONS
        ).parquet(*map(literal_path, paths))
        return [SchemaGroup(merged_df.schema, paths)]
    except (PySparkException, Py4JJavaError) as error:
        if not any(
            condition in str(error)
            for condition in (_SCHEMA_INFERENCE_ERROR, *_SCHEMA_MERGE_ERRORS)
        ):
            raise
        if len(paths) == 1 or _SCHEMA_INFERENCE_ERROR in str(error):
            return []
    mid = len(paths) // 2
    return group_files_by_schema(spark, paths[:mid]) + group_files_by_schema(
        spark, paths[mid:]
    )


def merge_schema_groups(
    groups: Sequence[SchemaGroup], split_sizes: Mapping[str, int | None]
) -> list[SchemaGroup]:
    """Return one group per distinct schema and split size. ``split_sizes`` holds the overrides by path."""
    merged_groups: dict[tuple, SchemaGroup] = {}
    for group in groups:
        schema_key = group.schema.simpleString()
        for path in group.paths:
            split_bytes = split_sizes.get(path)
            merged_groups.setdefault(
                (schema_key, split_bytes), SchemaGroup(group.schema, [], split_bytes)
            ).paths.append(path)
    return list(merged_groups.values())


def read_footer_row_counts(
    spark: SparkSession, paths: list[str], file_name: Column
) -> DataFrame:
    """Return the footer row count, as ``declared``, of each non-empty file with a footer. No column data is read."""
    file_names_df = SchemaGroup(StructType.fromDDL("_no_such_column int"), paths).read(
        spark, file_name.alias("file_name")
    )
    return file_names_df.groupBy("file_name").agg(count("*").alias("declared"))


def evolve_schema(schema: StructType, groups: Sequence[SchemaGroup]) -> StructType:
    """Extend ``schema`` with the new columns found in ``groups``. Each column keeps its first-seen type."""
    fields: dict[str, StructField] = {}
    for field in [*schema, *(field for group in groups for field in group.schema)]:
        fields.setdefault(field.name.lower(), StructField(field.name, field.dataType))
    return StructType(list(fields.values()))


def _try_cast_lossless(text: Column, data_type: DataType) -> Column:
    """Cast a string column, returning null where a direct cast would lose data, e.g. by truncating a fraction."""
    if isinstance(data_type, IntegralType):
        number = text.try_cast("decimal(38,18)")
        return when(number == floor(number), number.try_cast(data_type))
    return (
        text.try_cast(data_type)
        if isinstance(data_type, AtomicType)
        else lit(None).cast(data_type)
    )


def cast_columns_to_schema(
    source_schema: StructType, target_schema: StructType
) -> tuple[list[Column], Column]:
    """Return the source columns cast to ``target_schema``, and a map of the values that failed to cast.

    Column names are matched case-insensitively. Missing columns and failed casts become null. The map holds each
    failed value as a string, keyed by column name.
    """
    source_fields = {field.name.lower(): field for field in source_schema}
    values, failure_entries = [], []
    for field in target_schema:
        source_field = source_fields.get(field.name.lower())
        value = (
            col(quoted(source_field.name))
            if source_field
            else lit(None).cast(field.dataType)
        )
        if source_field and source_field.dataType != field.dataType:
            text = value.cast("string")
            value = _try_cast_lossless(text, field.dataType)
            failure_entries += [lit(field.name), when(value.isNull(), text)]
        values.append(value)
    cast_failures = create_map(*failure_entries).cast("map<string, string>")
    return values, (
        map_filter(cast_failures, lambda _, text: text.isNotNull())
        if failure_entries
        else cast_failures
    )

"""Bronze ingestion of Parquet deliveries, with schema evolution and a quarantine table for unreadable files."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    format_string,
    lit,
    split,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from caudal.operators.bounded import collect_distinct_values
from caudal.operators.combine import union_by_name
from caudal.plans.nights import (
    CheckpointLog,
    find_changed_nights,
    split_into_batches,
    compute_night_fingerprints,
)
from caudal.session import map_concurrently
from caudal.sources.drifting import (
    cast_columns_to_schema,
    read_footer_row_counts,
    evolve_schema,
    group_files_by_schema,
    get_row_group_split_size,
    merge_schema_groups,
)
from caudal.sources.files import HadoopFolder
from caudal.sources.folders import relative_file_path, read_binary_files
from caudal.sources.schemas import TRANSACTION_FIELDS, to_ddl
from caudal.sources.storage import (
    materialize,
    resolve_output_folder,
    read_parquet_or_empty,
    restate_partitions,
)
from caudal.sources.tables import empty_dataframe

MAX_FILES_PER_BATCH = 1_000_000
DELIVERY_SCHEMA = to_ddl({"row_id": "bigint", **TRANSACTION_FIELDS})

_LINEAGE_FIELDS = {
    "delivery": "string",
    "file_name": "string",
    "unparsed": "map<string, string>",
}
_QUARANTINE_SCHEMA = "delivery string, file_name string, reason string"
_COLLISION_PREFIX = "sent_"


def _to_stored_name(column: str) -> str:
    """Prefix a source column name if it would collide with a lineage column."""
    return (
        _COLLISION_PREFIX + column
        if column.lower().replace(_COLLISION_PREFIX, "") in _LINEAGE_FIELDS
        else column
    )


def _to_source_name(column: str) -> str:
    return (
        column.removeprefix(_COLLISION_PREFIX)
        if column.lower().replace(_COLLISION_PREFIX, "") in _LINEAGE_FIELDS
        else column
    )


def _parse_delivery(name: str) -> str:
    return name.partition("/")[0]


def _split_file_name(df: DataFrame) -> DataFrame:
    """Split ``file_name``, a path relative to the landing folder, into ``delivery`` and the remaining path."""
    path_parts = split("file_name", "/", 2)
    return df.withColumns(
        {"delivery": path_parts[0], "file_name": element_at(path_parts, -1)}
    )


class ParquetBronze:
    """The bronze and quarantine tables, partitioned by delivery. Reloading a delivery overwrites its partitions.

    Each row has the ``declared_schema`` columns, any columns added by a source, its ``delivery`` and ``file_name``,
    and an ``unparsed`` map with the text of each value that couldn't be cast to its column's type.
    """

    def __init__(
        self, spark: SparkSession, folder: str, declared_schema: str = DELIVERY_SCHEMA
    ):
        self._spark = spark
        self._declared = StructType.fromDDL(declared_schema)
        self.path = f"{folder}/bronze_parquet"
        self._quarantine = f"{folder}/quarantined_files"
        self._log = CheckpointLog(spark, f"{folder}/bronze_parquet_progress")

    def _columns(self) -> StructType:
        """Return the merged schema of the source columns loaded so far, or the declared schema if there are none."""
        if not HadoopFolder(self._spark, self.path).names():
            return self._declared
        stored = (
            self._spark.read.option("mergeSchema", True)
            .parquet(self.path)
            .drop(*_LINEAGE_FIELDS)
        )
        return StructType(
            [
                StructField(_to_source_name(field.name), field.dataType)
                for field in stored.schema
            ]
        )

    def _schema(self, source_schema: StructType) -> StructType:
        stored_fields = [
            StructField(_to_stored_name(field.name), field.dataType)
            for field in source_schema
        ]
        return StructType(
            [*StructType.fromDDL(to_ddl(_LINEAGE_FIELDS)), *stored_fields]
        )

    def read(self) -> DataFrame:
        """Return all rows of the bronze table."""
        return read_parquet_or_empty(
            self._spark, self.path, self._schema(self._columns())
        )

    def quarantine(self) -> DataFrame:
        """Return the files that couldn't be read in full, each with its ``reason``."""
        return read_parquet_or_empty(self._spark, self._quarantine, _QUARANTINE_SCHEMA)

    def load(
        self, landing_dir: str, deliveries_per_batch: int, again: Sequence[str] = ()
    ) -> None:
        """Load each delivery in the landing folder that is new, has changed, or is listed in ``again``."""
        listing = materialize(
            read_binary_files(self._spark, landing_dir).drop("content")
        )
        files = _split_file_name(listing.withColumn("path", col("file_name")))
        processed = {
            delivery: fingerprint
            for delivery, fingerprint in self._log.finished.items()
            if delivery not in again
        }
        pending = find_changed_nights(
            compute_night_fingerprints(
                files, ["file_name", "bytes", "modified"], "delivery"
            ),
            processed,
        )
        for deliveries in split_into_batches(pending, deliveries_per_batch):
            file_names = collect_distinct_values(
                files.filter(col("delivery").isin(*deliveries)),
                "path",
                MAX_FILES_PER_BATCH,
            )
            self._store_rows(landing_dir, file_names, {})
            unreadable = self._unreadable(landing_dir, file_names)
            if self._salvage(landing_dir, file_names, unreadable):
                unreadable = self._unreadable(landing_dir, file_names)
            restate_partitions(
                unreadable.drop("damaged"), self._quarantine, "delivery", deliveries
            )
            self._log.record(deliveries)

    def _salvage(
        self, landing_dir: str, file_names: list[str], unreadable: DataFrame
    ) -> bool:
        """Reload deliveries whose corrupt files may still have readable row groups. Return whether any was reloaded."""
        corrupt_files = collect_distinct_values(
            unreadable, "damaged", MAX_FILES_PER_BATCH
        )
        sizes = map_concurrently(
            self._spark,
            lambda name: get_row_group_split_size(self._spark, f"{landing_dir}/{name}"),
            corrupt_files,
        )
        split_sizes = {
            name: size for name, size in zip(corrupt_files, sizes, strict=True) if size
        }
        if deliveries := set(map(_parse_delivery, split_sizes)):
            self._store_rows(
                landing_dir,
                [name for name in file_names if _parse_delivery(name) in deliveries],
                split_sizes,
            )
        return bool(deliveries)

    def _store_rows(
        self, landing_dir: str, file_names: list[str], split_sizes: Mapping[str, int]
    ) -> None:
        """Overwrite the delivery partitions made up of these files. ``split_sizes`` holds per-file overrides."""
        spark, delivery_paths = self._spark, {}
        for name in file_names:
            delivery_paths.setdefault(_parse_delivery(name), []).append(
                f"{landing_dir}/{name}"
            )
        delivery_groups = map_concurrently(
            spark,
            lambda paths: group_files_by_schema(spark, paths),
            delivery_paths.values(),
        )
        split_size_by_path = {
            f"{landing_dir}/{name}": size for name, size in split_sizes.items()
        }
        schema_groups = merge_schema_groups(
            [group for groups in delivery_groups for group in groups],
            split_size_by_path,
        )
        source_schema = evolve_schema(self._columns(), schema_groups)
        table_schema = self._schema(source_schema)

        dfs = [empty_dataframe(spark, table_schema)]
        for group in schema_groups:
            cast_columns, unparsed = cast_columns_to_schema(group.schema, source_schema)
            columns = [
                lit(""),
                relative_file_path(spark, landing_dir),
                unparsed,
                *cast_columns,
            ]
            aliased_columns = [
                column.alias(name)
                for column, name in zip(columns, table_schema.names, strict=True)
            ]
            dfs.append(_split_file_name(group.read(spark, *aliased_columns)))
        restate_partitions(
            union_by_name(dfs), self.path, "delivery", list(delivery_paths)
        )

    def _unreadable(self, landing_dir: str, file_names: list[str]) -> DataFrame:
        """Return files with no readable footer, and ``damaged`` files that yielded fewer rows than their footer declares."""
        spark = self._spark
        delivery_filter = col("delivery").isin(*set(map(_parse_delivery, file_names)))
        loaded = read_parquet_or_empty(
            spark, self.path, "delivery string, file_name string"
        ).filter(delivery_filter)
        listing = spark.createDataFrame(
            pa.table({"file_name": file_names, "path": file_names})
        )
        footer_counts = read_footer_row_counts(
            spark,
            [f"{landing_dir}/{name}" for name in file_names],
            relative_file_path(spark, landing_dir),
        )
        files = materialize(listing.join(footer_counts, "file_name", "left"))

        files_without_count = collect_distinct_values(
            files.filter(col("declared").isNull()), "file_name", MAX_FILES_PER_BATCH
        )
        schema_groups = map_concurrently(
            spark,
            lambda name: group_files_by_schema(spark, [f"{landing_dir}/{name}"]),
            files_without_count,
        )
        empty_files = [
            name
            for name, groups in zip(files_without_count, schema_groups, strict=True)
            if groups
        ]
        loaded_counts = loaded.groupBy("delivery", "file_name").count()
        joined = _split_file_name(
            files.filter(~col("file_name").isin(empty_files))
        ).join(loaded_counts, loaded_counts.columns[:2], "left")
        partial_read_message = format_string(
            "only %d of %d rows could be read", zeroifnull("count"), "declared"
        )
        reason = when(col("declared").isNull(), "no readable Parquet footer")
        reason = reason.when(
            zeroifnull("count") < col("declared"), partial_read_message
        )
        error_columns = reason.alias("reason"), when(
            col("declared").isNotNull(), col("path")
        ).alias("damaged")
        return materialize(
            joined.select("delivery", "file_name", *error_columns).dropna(
                subset="reason"
            )
        )


def bronze_ingest_parquet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    deliveries_per_batch: int = 12,
    again: Sequence[str] = (),
) -> DataFrame:
    """Ingest Parquet deliveries into one bronze table, handling schema drift and quarantining unreadable files.

    For this job, ``data_dir`` contains one folder of files per delivery. All readable row groups of a corrupt file are
    loaded. ``again`` lists deliveries to reload even if unchanged, for example after a storage outage. The result
    contains all bronze rows, plus one row per quarantined file with its name in ``corrupt_file``.
    """
    bronze = ParquetBronze(spark, resolve_output_folder(spark, out_dir))
    bronze.load(data_dir, deliveries_per_batch, again)
    records = (
        bronze.read()
        .withColumn("unparsed_amount", col("unparsed")["amount"])
        .drop("file_name", "unparsed")
    )
    return union_by_name(
        [
            records,
            bronze.quarantine().select(
                "delivery", col("file_name").alias("corrupt_file")
            ),
        ]
    )

"""Streaming sinks: Spark's file sink for append-only rows, and one partition per micro-batch for rows that get updated."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from caudal.operators.versions import latest_per_key
from caudal.sources.files import HadoopFolder
from caudal.sources.storage import read_parquet_or_empty, replace_table

QUARANTINE = "quarantine"


def checkpoint_path(folder: str) -> str:
    """Return the checkpoint location of the stream that writes to ``folder``."""
    return f"{folder}/checkpoint"


def build_append_writer(df: DataFrame, table: str, folder: str) -> DataStreamWriter:
    """Build a writer that appends to ``table`` under ``folder`` exactly once. Readers never see uncommitted micro-batches."""
    writer = df.writeStream.format("parquet")
    return writer.options(
        path=f"{folder}/{table}", checkpointLocation=checkpoint_path(folder)
    )


def build_foreach_batch_writer(
    df: DataFrame, process_batch: Callable[[DataFrame, int], object], folder: str
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each micro-batch and its id, and checkpoints under ``folder``."""
    return df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path(folder)
    )


class BatchTable:
    """A Parquet table partitioned by ``batch_no``. A micro-batch replayed after a restart overwrites its own partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = partition_by

    def write(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Write a micro-batch to its partition and return the rows read back from storage."""
        if HadoopFolder(self._spark, self._path).exists(f"batch_no={batch_no + 1}"):
            raise RuntimeError(
                f"{self._path} is already past batch {batch_no}: the checkpoint was lost"
            )
        partition_path = f"{self._path}/batch_no={batch_no}"
        replace_table(
            df.to(StructType.fromDDL(self._schema)), partition_path, self._partition_by
        )
        return read_parquet_or_empty(self._spark, partition_path, self._schema)

    def read(self) -> DataFrame:
        """Return the rows of all micro-batches, with their ``batch_no``."""
        return read_parquet_or_empty(
            self._spark, self._path, f"{self._schema}, batch_no bigint"
        )

    def latest(self, key_columns: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, by ``batch_no``."""
        return latest_per_key(self.read(), key_columns, ["batch_no"]).drop("batch_no")


class ZonedSink:
    """Appends a stream to ``<folder>/tables/zone=<zone>``, partitioned by the ``zone`` column.

    Spark's file sink commits all zones of a micro-batch atomically and exactly once. Query them through ``read``,
    which uses the sink's metadata log and so ignores files from uncommitted micro-batches.
    """

    def __init__(self, df: DataFrame, folder: str):
        self._rows = df
        self._folder = folder

    def writer(self) -> DataStreamWriter:
        """Build the stream writer that appends to the zones, without starting it."""
        return build_append_writer(self._rows, "tables", self._folder).partitionBy(
            "zone"
        )

    def read(self) -> DataFrame:
        """Return the committed rows of all zones."""
        return read_parquet_or_empty(
            self._rows.sparkSession, f"{self._folder}/tables", self._rows.schema
        )

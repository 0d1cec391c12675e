"""State store configuration and helpers for stateful streaming queries."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from caudal.session import clone_session
from caudal.sources.files import HadoopFolder

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_PARAMETERS_PATH = "_parameters"

# RocksDB keeps state on disk and changelog checkpointing uploads only changes, so micro-batch cost doesn't grow with history.
STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # Merge events into sessions before the shuffle to limit skew from highly active users.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Unlike the default INT96 type, this supports predicate pushdown, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Create a separate session for streams whose state may not fit in memory."""
    return clone_session(spark, STATE_SETTINGS)


def pin_parameters(spark: SparkSession, folder: str, **parameters: int) -> None:
    """Persist the parameters a stream's state depends on, and raise ``ValueError`` if a later run uses different values.

    Spark resumes from a checkpoint even if literals in the query plan have changed, which would give results
    consistent with neither the old nor the new value.
    """
    stream_folder = HadoopFolder(spark, folder)
    if not stream_folder.exists(_PARAMETERS_PATH):
        stream_folder.create_text(_PARAMETERS_PATH, json.dumps(parameters))
    elif (
        pinned := json.loads(stream_folder.read_text(_PARAMETERS_PATH))
    ) != parameters:
        raise ValueError(
            f"{folder} was started with {pinned}; choose another folder for {parameters}"
        )


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate an at-least-once stream on the integer column ``key``, regardless of how late a duplicate arrives.

    Only the keys are kept in state. ``dropDuplicates`` alone would shuffle every duplicate, so most are removed
    within each Arrow batch first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])

"""Exactly-once ledger entries from an at-least-once feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from caudal.sources.schemas import TABLE_COLUMNS, LEDGER, to_ddl
from caudal.sources.storage import resolve_output_folder, read_parquet_or_empty
from caudal.streaming.feeds import DEFAULT_BATCHES, run_available_now, read_table_stream
from caudal.streaming.sinks import build_append_writer
from caudal.streaming.state import deduplicate_stream, create_stateful_session


class DeduplicatedLedger:
    """A table of ledger entries deduplicated by ``entry_id``, regardless of how late a duplicate arrives."""

    def __init__(self, spark: SparkSession, out_dir: str | None):
        self._spark = spark
        self.folder = f"{resolve_output_folder(spark, out_dir)}/distinct_ledger"

    def writer(self, ledger: DataFrame) -> DataStreamWriter:
        """Build the stream writer that appends new entries, without starting it."""
        return build_append_writer(
            deduplicate_stream(ledger, "entry_id"), "entries", self.folder
        )

    def read(self) -> DataFrame:
        """Return all entries written so far."""
        return read_parquet_or_empty(
            self._spark, f"{self.folder}/entries", to_ddl(TABLE_COLUMNS[LEDGER])
        )


def stream_dedup_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Deduplicate the at-least-once ledger feed into a table that holds each entry exactly once."""
    ledger = DeduplicatedLedger(spark, out_dir)
    run_available_now(
        ledger.writer(
            read_table_stream(
                create_stateful_session(spark), data_dir, LEDGER, ledger.folder, batches
            )
        )
    )
    return ledger.read()

"""Validate streaming transactions with the same data quality rules as the nightly audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from caudal.plans.quality.rulebook import transaction_rules
from caudal.plans.quality.rules import with_failure_reasons
from caudal.sources.schemas import BRANCHES, CUSTOMERS, TRANSACTIONS
from caudal.sources.storage import resolve_output_folder
from caudal.sources.tables import read_tables
from caudal.streaming.feeds import DEFAULT_BATCHES, run_available_now, read_table_stream
from caudal.streaming.sinks import QUARANTINE, ZonedSink

PASSED = "passed"


def build_quality_sink(
    transactions: DataFrame, customers: DataFrame, branches: DataFrame, folder: str
) -> ZonedSink:
    """Build a sink that validates transactions against static dimensions and routes them to the passed or quarantine zone."""
    validated = with_failure_reasons(
        transactions, transaction_rules(customers, branches, store_ids=True)
    )
    return ZonedSink(
        validated.withColumn(
            "zone", when(col("reasons") == "", PASSED).otherwise(QUARANTINE)
        ),
        folder,
    )


def stream_quality_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Validate and write transactions as they arrive, and return the quarantined rows with their failure reasons."""
    folder = f"{resolve_output_folder(spark, out_dir)}/quality_gate"
    transactions = read_table_stream(spark, data_dir, TRANSACTIONS, folder, batches)
    sink = build_quality_sink(
        transactions, *read_tables(spark, data_dir, CUSTOMERS, BRANCHES), folder
    )
    run_available_now(sink.writer())
    return (
        sink.read()
        .filter(col("zone") == QUARANTINE)
        .select("row_id", "transaction_id", "load_date", "reasons")
    )

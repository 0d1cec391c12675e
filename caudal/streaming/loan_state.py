"""Track each loan's current delinquency from the change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from caudal.functions.values import nan_to_null
from caudal.plans.loanbook.changes import CHANGE_ORDER, is_delete
from caudal.sources.schemas import LOAN_CHANGES
from caudal.sources.storage import resolve_output_folder
from caudal.streaming.feeds import DEFAULT_BATCHES, run_available_now, read_table_stream
from caudal.streaming.sinks import BatchTable, build_foreach_batch_writer
from caudal.streaming.state import deduplicate_stream, create_stateful_session

_INPUT_COLUMNS = [
    "change_id",
    "loan_id",
    "op",
    "effective_date",
    "outstanding_balance",
    "days_past_due",
]
_STATE_SCHEMA = """
    loan_id string, change_id bigint, effective_date date, deleted boolean, outstanding_balance double,
    days_past_due bigint, changes bigint, worst_days_past_due bigint
"""


def compute_loan_states(changes: DataFrame) -> DataFrame:
    """Compute each loan's current state from deduplicated changes, streaming or batch, regardless of arrival order."""
    state_struct = struct(
        "change_id",
        "effective_date",
        is_delete().alias("deleted"),
        when(~is_delete(), nan_to_null("outstanding_balance")).alias(
            "outstanding_balance"
        ),
        when(~is_delete(), col("days_past_due")).alias("days_past_due"),
    )
    aggregated = changes.groupBy("loan_id").agg(
        max_by(state_struct, struct(*CHANGE_ORDER)).alias("current"),
        count("*").alias("changes"),
        F.max("days_past_due").alias("worst_days_past_due"),
    )
    return aggregated.select("loan_id", "current.*", "changes", "worst_days_past_due")


class LoanStateTable:
    """The persisted state of every loan in the feed. Each micro-batch reads and writes only the loans it changes."""

    def __init__(self, spark: SparkSession, out_dir: str | None):
        self.folder = f"{resolve_output_folder(spark, out_dir)}/loan_states"
        self._states = BatchTable(spark, f"{self.folder}/states", _STATE_SCHEMA)

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        """Build the stream writer that updates loan states, without starting it."""
        states = compute_loan_states(
            deduplicate_stream(changes.select(*_INPUT_COLUMNS), "change_id")
        )
        return build_foreach_batch_writer(
            states, self._states.write, self.folder
        ).outputMode("update")

    def read(self) -> DataFrame:
        """Return the current state of every loan, including deleted loans."""
        return self._states.latest(["loan_id"])


def stream_loan_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain each loan's current delinquency, handling late changes, duplicates and deletes."""
    state_table = LoanStateTable(spark, out_dir)
    changes = read_table_stream(
        create_stateful_session(spark),
        data_dir,
        LOAN_CHANGES,
        state_table.folder,
        batches,
        _INPUT_COLUMNS,
    )
    run_available_now(state_table.writer(changes))
    return state_table.read()

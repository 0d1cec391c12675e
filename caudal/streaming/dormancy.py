"""Detect dormant customers and alert when they reactivate.

The state store holds each customer's last active day. Passing a key's rows and state to Python takes milliseconds
regardless of their size, so state is keyed by a shard of customers. Each shard times out the day after its earliest
inactivity threshold is reached. The watermark is the latest load date in the stream, so a customer can be marked
dormant without receiving any new rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from datetime import date

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    datediff,
    explode,
    lit,
    pmod,
    timestamp_millis,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from caudal.functions.dates import MICROS_PER_DAY
from caudal.operators.versions import top_n_per_key
from caudal.plans.nights import (
    CheckpointLog,
    find_changed_nights,
    split_into_batches,
    is_in_nights,
    compute_night_fingerprints,
)
from caudal.plans.views import is_approved
from caudal.sources.schemas import TRANSACTIONS
from caudal.sources.storage import resolve_output_folder, read_parquet_or_empty
from caudal.sources.tables import read_table
from caudal.streaming.feeds import DEFAULT_BATCHES, run_available_now
from caudal.streaming.sinks import build_append_writer
from caudal.streaming.state import pin_parameters, create_stateful_session

INACTIVITY_DAYS = 90
NUM_SHARDS = 1_024
DORMANT = "dormant"
REACTIVATED = "reactivated"
WITHDRAWN = "withdrawn"

_INPUT_COLUMNS = [
    "row_id",
    "transaction_id",
    "customer_id",
    "transaction_date",
    "status",
    "load_date",
]
_EVENT_SCHEMA_TEMPLATE = "customer_id string, last_active {day}, outcome string, reactivated_on {day}, transaction_id string"
# Use ordinal days (counted from year 1) because timeout timestamps must be positive.
_EPOCH_ORDINAL = date(1970, 1, 1).toordinal()
_MILLIS_PER_DAY = MICROS_PER_DAY // 1_000


def _to_ordinal(date_col: str) -> Column:
    return unix_date(date_col) + _EPOCH_ORDINAL


def _deduplicate_customer_days(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the first row per customer and day in each Arrow batch. Later rows can't affect state, so they skip the shuffle."""
    aggregations = [
        ("night", "first"),
        ("row_id", "first"),
        ("transaction_id", "first"),
        ("night", "max"),
    ]
    for batch in batches:
        sorted_table = pa.table(batch).sort_by(
            [("night", "ascending"), ("row_id", "ascending")]
        )
        first_rows = sorted_table.group_by(
            ["customer_id", "day"], use_threads=False
        ).aggregate(aggregations)
        yield from first_rows.rename_columns(
            [*batch.column_names, "latest_night"]
        ).to_batches()


def _build_activity_stream(transactions: DataFrame) -> DataFrame:
    """Return approved rows with a customer and a date, watermarked by the latest load date across all rows.

    Spark drops rows older than the watermark, so ``clock`` is set only on copies that advance the watermark and are
    then filtered out.
    """
    is_active = is_approved() & col("transaction_date").isNotNull()
    activity = transactions.select(
        when(is_active, col("customer_id")).alias("customer_id"),
        _to_ordinal("transaction_date").alias("day"),
        _to_ordinal("load_date").alias("night"),
        "row_id",
        "transaction_id",
    )
    load_time = timestamp_millis(col("latest_night").cast("long") * _MILLIS_PER_DAY)
    null_time = lit(None)
    event_times = when(col("customer_id").isNull(), array(load_time)).otherwise(
        array(load_time, null_time)
    )
    return (
        activity.mapInArrow(
            _deduplicate_customer_days, f"{activity.schema.toDDL()}, latest_night int"
        )
        .withColumn("clock", explode(event_times))
        .withWatermark("clock", "0 seconds")
        .where(col("clock").isNull())
    )


def _collect_first_arrivals(chunks: Iterable[pd.DataFrame]) -> list[tuple]:
    """Return the first row per customer and day in arrival order, without buffering the other rows."""
    first_rows = {}
    for chunk in chunks:
        columns = [
            chunk[name].tolist()
            for name in ("night", "row_id", "transaction_id", "customer_id", "day")
        ]
        for row in zip(*columns, strict=True):
            if row < first_rows.setdefault(customer_day := row[-2:], row):
                first_rows[customer_day] = row
    return sorted(first_rows.values())


def _make_state_update_fn(silent_days: int) -> Callable:
    def update_state(
        _: tuple[int], chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Apply a shard's new activity, then mark customers past the inactivity threshold as dormant."""
        active, dormant = state.get if state.exists else ({}, {})
        events = []
        for (
            _night,
            _row_id,
            transaction_id,
            customer_id,
            day,
        ) in _collect_first_arrivals(() if state.hasTimedOut else chunks):
            last_active = active.get(customer_id, dormant.get(customer_id))
            if last_active is None or day > last_active:
                if last_active is not None and day - last_active > silent_days:
                    events.append(
                        (customer_id, last_active, REACTIVATED, day, transaction_id)
                    )
                elif customer_id in dormant:
                    events.append((customer_id, last_active, WITHDRAWN, None, None))
                active[customer_id] = day
                dormant.pop(customer_id, None)

        cutoff_day = state.getCurrentWatermarkMs() // _MILLIS_PER_DAY - silent_days
        for customer_id in [
            customer_id
            for customer_id, last_active in active.items()
            if last_active < cutoff_day
        ]:
            dormant[customer_id] = active.pop(customer_id)
            events.append((customer_id, dormant[customer_id], DORMANT, None, None))
        state.update((active, dormant))
        if active:
            state.setTimeoutTimestamp(
                (min(active.values()) + silent_days) * _MILLIS_PER_DAY
            )
        if events:
            yield pd.DataFrame(
                events,
                columns=[
                    column.split()[0] for column in _EVENT_SCHEMA_TEMPLATE.split(",")
                ],
            )

    return update_state


class DormancyMonitor:
    """A persisted log of events, each describing the inactivity period after a customer's ``last_active`` day.

    ``dormant`` means the period has exceeded ``silent_days``. ``reactivated`` is the alert for activity dated after such
    a period, and is never retracted. ``withdrawn`` retracts a ``dormant`` event because a late-arriving row falls
    within the period.

    The number of ``shards`` does not affect results. A task holds one shard's customers and new active days in memory
    at a time, so increase it for tens of millions of customers. ``silent_days`` and ``shards`` are pinned to the output
    folder on the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None,
        silent_days: int = INACTIVITY_DAYS,
        shards: int = NUM_SHARDS,
    ):
        if shards < 1:
            raise ValueError("a watch needs at least one shard")
        self._spark = spark
        self._silent_days = silent_days
        self._shards = shards
        self.folder = f"{resolve_output_folder(spark, out_dir)}/dormancy"
        pin_parameters(spark, self.folder, silent_days=silent_days, shards=shards)

    def writer(self, transactions: DataFrame) -> DataStreamWriter:
        """Build the event stream writer without starting it. Each micro-batch is processed in load date and row id order."""
        events = (
            _build_activity_stream(transactions)
            .withColumn("shard", pmod(xxhash64("customer_id"), lit(self._shards)))
            .groupBy("shard")
            .applyInPandasWithState(
                _make_state_update_fn(self._silent_days),
                outputStructType=_EVENT_SCHEMA_TEMPLATE.format(day="int"),
                stateStructType="active map<string, int>, dormant map<string, int>",
                outputMode="append",
                timeoutConf=GroupStateTimeout.EventTimeTimeout,
            )
        )
        date_columns = {
            name: date_from_unix_date(col(name) - _EPOCH_ORDINAL)
            for name in ("last_active", "reactivated_on")
        }
        return build_append_writer(
            events.withColumns(date_columns), "events", self.folder
        )

    def events(self) -> DataFrame:
        """Return all events logged so far."""
        return read_parquet_or_empty(
            self._spark,
            f"{self.folder}/events",
            _EVENT_SCHEMA_TEMPLATE.format(day="date"),
        )

    def report(self, as_of: date | None) -> DataFrame:
        """Return all alerts and currently dormant customers, with ``silent_days`` counted to reactivation or ``as_of``."""
        outcome = col("outcome")
        final_events = top_n_per_key(
            self.events(), ["customer_id", "last_active"], [outcome == DORMANT], 1
        ).drop("place")
        inactive_days = datediff(coalesce("reactivated_on", lit(as_of)), "last_active")
        return final_events.where(outcome != WITHDRAWN).withColumn(
            "silent_days", inactive_days
        )


def stream_dormant_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    silent_days: int = INACTIVITY_DAYS,
    through: date | None = None,
    batches: int = DEFAULT_BATCHES,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Detect customers who become dormant, and emit an alert when one reactivates.

    Results depend on arrival order, so loads that are new or have grown, up to ``through``, are staged oldest first,
    and each staged group is processed as one micro-batch. Replaying a row is idempotent.
    """
    monitor = DormancyMonitor(spark, out_dir, silent_days, shards)
    stream_spark = create_stateful_session(spark)
    transactions = read_table(spark, data_dir, TRANSACTIONS).select(*_INPUT_COLUMNS)
    staging_path = f"{monitor.folder}/deliveries"
    checkpoint_log = CheckpointLog(spark, f"{monitor.folder}/finished_nights")
    fingerprints = compute_night_fingerprints(transactions, ["row_id"], "load_date")
    for nights in split_into_batches(
        find_changed_nights(fingerprints, checkpoint_log.finished, through),
        math.ceil(len(fingerprints) / batches) or 1,
    ):
        transactions.where(is_in_nights(nights, "load_date")).write.parquet(
            staging_path, mode="append"
        )
        run_available_now(
            monitor.writer(
                stream_spark.readStream.schema(transactions.schema).parquet(
                    staging_path
                )
            )
        )
        checkpoint_log.record(nights)
    return monitor.report(checkpoint_log.last_night())

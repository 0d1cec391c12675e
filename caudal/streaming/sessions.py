"""Sessionize the stream of training toggles into study sessions.

Spark's session windows keep only the start and end of each open session in state, and emit the session once the
watermark passes it. Its metrics are then computed from the stored toggles and persisted. Spark would drop or misassign
a toggle older than the watermark, so such a toggle is flagged ``late`` and processed immediately as a single-event
closed session: it is merged with any stored sessions within the gap, and their metrics are recomputed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    lit,
    session_window,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from caudal.functions.dates import MICROS_PER_DAY
from caudal.operators.combine import lookup, union_by_name
from caudal.operators.intervals import Span, merge_intervals, overlap_join
from caudal.operators.versions import latest_per_key
from caudal.sources.files import HadoopFolder
from caudal.sources.schemas import TABLE_COLUMNS, STEP_TOGGLES, to_ddl
from caudal.sources.storage import materialize, resolve_output_folder
from caudal.streaming.feeds import DEFAULT_BATCHES, run_available_now, read_table_stream
from caudal.streaming.sinks import (
    BatchTable,
    checkpoint_path,
    build_foreach_batch_writer,
)
from caudal.streaming.state import pin_parameters, create_stateful_session

GAP_MINUTES = 30
ALLOWED_LATENESS_MINUTES = 24 * 60

_MICROS_PER_MINUTE = 60_000_000
_USER_KEY = ["user_id"]
_SESSION_KEY = [*_USER_KEY, "session_start"]
_EVENT_SCHEMA = f"{to_ddl(TABLE_COLUMNS[STEP_TOGGLES])}, late boolean, first bigint, last bigint, kind string"
_SESSION_SCHEMA = """
    user_id bigint, session_start timestamp, session_end timestamp,
    toggles bigint, tracks_touched bigint, steps_touched bigint
"""


def _is_at_or_after(timestamp_col: str, micros: int | None) -> Column:
    return col(timestamp_col) >= timestamp_micros(lit(micros).cast("long"))


def _get_current_sessions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each session, unless it is a tombstone (a row with null ``toggles``)."""
    return (
        latest_per_key(versions, _SESSION_KEY, ["batch_no", "toggles"])
        .dropna(subset="toggles")
        .drop("batch_no")
    )


class StudySessions:
    """Persisted study sessions. A user's session ends when consecutive toggles are more than ``gap_minutes`` apart.

    A session closes once event time has advanced ``wait_minutes`` past that gap. This watermark delay determines how
    long sessions stay in state and how many need correcting later, but does not affect the result. ``gap_minutes`` is
    pinned to the output folder on the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None,
        gap_minutes: int = GAP_MINUTES,
        wait_minutes: int = ALLOWED_LATENESS_MINUTES,
    ):
        if gap_minutes < 1 or wait_minutes < 0:
            raise ValueError(
                "the gap must be at least a minute, and the wait can't be negative"
            )
        self._spark = spark
        self.folder = f"{resolve_output_folder(spark, out_dir)}/study_sessions"
        pin_parameters(spark, self.folder, gap_minutes=gap_minutes)
        self._gap = gap_minutes * _MICROS_PER_MINUTE
        self._wait = wait_minutes * _MICROS_PER_MINUTE
        self._arrivals = BatchTable(
            spark, f"{self.folder}/arrivals", _EVENT_SCHEMA, ["kind"]
        )
        self._watermarks = BatchTable(
            spark, f"{self.folder}/watermarks", "micros bigint"
        )
        self._sessions = BatchTable(spark, f"{self.folder}/sessions", _SESSION_SCHEMA)

    def writer(self, toggles: DataFrame) -> DataStreamWriter:
        """Build the stream writer that updates the sessions, without starting it."""
        windows = (
            toggles.withWatermark("toggled_at", f"{self._wait} microseconds")
            .groupBy(
                *_USER_KEY, session_window("toggled_at", f"{self._gap} microseconds")
            )
            .count()
        )
        closed_spans = self._spans(windows).withColumn("kind", lit("finished"))
        return build_foreach_batch_writer(
            union_by_name([toggles.withColumn("kind", lit("toggle")), closed_spans]),
            self.apply,
            self.folder,
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        """Persist a micro-batch's toggles and the sessions it closes or corrects."""
        is_prior_batch = col("batch_no") < batch_no
        event_time = unix_micros("toggled_at")
        watermark_row = (
            self._watermarks.read().filter(col("batch_no") == batch_no - 1).first()
        )
        watermark = watermark_row.micros if watermark_row else 0
        events = self._arrivals.write(
            batch_df.withColumn("late", event_time <= watermark), batch_no
        )
        next_watermark = greatest(F.max(event_time) - self._wait, lit(watermark))
        self._watermarks.write(events.agg(next_watermark.alias("micros")), batch_no)

        late_or_closed = events.filter(col("late") | (col("kind") == "finished"))
        spans = late_or_closed.select(
            *_USER_KEY,
            coalesce("first", event_time).alias("first"),
            coalesce("last", event_time).alias("last"),
        )
        superseded, recomputed = self._settle(
            spans, self._sessions.read().filter(is_prior_batch)
        )
        self._sessions.write(union_by_name([recomputed, superseded]), batch_no)

    def _spans(self, windows: DataFrame) -> DataFrame:
        """Return the ``first`` and ``last`` toggle times of each session window, in epoch microseconds."""
        start = unix_micros("session_window.start")
        end = unix_micros("session_window.end")
        return windows.select(
            *_USER_KEY, start.alias("first"), (end - self._gap).alias("last")
        )

    def _settle(
        self, spans: DataFrame, stored_sessions: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Merge ``spans`` with stored sessions within the gap, and return the superseded and the recomputed sessions.

        Only sessions and toggles from the earliest affected time onwards are read.
        """
        span = Span(col("first"), col("last"))
        padded_span = Span(span.first - self._gap, span.last + self._gap)
        session_span = Span(unix_micros("session_start"), unix_micros("session_end"))
        candidates = _get_current_sessions(
            stored_sessions.filter(
                _is_at_or_after(
                    "session_end", spans.agg(F.min(padded_span.first)).first()[0]
                )
            )
        )
        overlapping = overlap_join(
            candidates, spans, _USER_KEY, session_span, padded_span, MICROS_PER_DAY
        )
        superseded = materialize(
            overlapping.select(*_SESSION_KEY, "session_end").distinct()
        )

        intervals = union_by_name(
            [
                spans,
                superseded.select(
                    *_USER_KEY,
                    session_span.first.alias("first"),
                    session_span.last.alias("last"),
                ),
            ]
        )
        toggles = self.toggles().filter(
            _is_at_or_after("toggled_at", intervals.agg(F.min("first")).first()[0])
        )
        toggle_span = Span(unix_micros("toggled_at"), unix_micros("toggled_at"))
        bounds = timestamp_micros("first").alias("session_start"), timestamp_micros(
            "last"
        ).alias("session_end")
        merged = merge_intervals(intervals, _USER_KEY, span, self._gap)
        sessionized = overlap_join(
            toggles, merged, _USER_KEY, toggle_span, span, MICROS_PER_DAY
        )
        return superseded, sessionized.groupBy(*_USER_KEY, *bounds).agg(
            count_distinct("toggle_id").alias("toggles"),
            count_distinct("doc_id", "track_id").alias("tracks_touched"),
            count_distinct("doc_id", "track_id", "step_id").alias("steps_touched"),
        )

    def toggles(self) -> DataFrame:
        """Return every toggle as received, flagged ``late`` if its event time was at or before the watermark on arrival."""
        return (
            self._arrivals.read()
            .filter(col("kind") == "toggle")
            .select(*TABLE_COLUMNS[STEP_TOGGLES], "late")
        )

    def finished(self) -> DataFrame:
        """Return the persisted sessions with all corrections applied."""
        return _get_current_sessions(self._sessions.read())

    def held(self) -> DataFrame:
        """Return the spans of open sessions, read from the state store as of the last micro-batch."""
        return self._spans(
            self._spark.read.format("statestore")
            .load(checkpoint_path(self.folder))
            .select("value.*")
        )

    def read(self) -> DataFrame:
        """Return all sessions so far, treating open sessions as closed."""
        if not HadoopFolder(self._spark, checkpoint_path(self.folder)).names("commits"):
            return self.finished()
        superseded, recomputed = self._settle(
            materialize(self.held()), self._sessions.read()
        )
        return union_by_name(
            [
                lookup(
                    self.finished(),
                    superseded.select(*_SESSION_KEY),
                    _SESSION_KEY,
                    "left_anti",
                ),
                recomputed,
            ]
        )


def stream_study_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    gap_minutes: int = GAP_MINUTES,
    wait_minutes: int = ALLOWED_LATENESS_MINUTES,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Group training toggles into study sessions, keeping only open sessions in state and never dropping late toggles."""
    stream_spark = create_stateful_session(spark)
    sessions = StudySessions(stream_spark, out_dir, gap_minutes, wait_minutes)
    run_available_now(
        sessions.writer(
            read_table_stream(
                stream_spark, data_dir, STEP_TOGGLES, sessions.folder, batches
            )
        )
    )
    return sessions.read()

"""As-of join: match each event to the report in effect at its time."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, unix_micros
from pyspark.sql.types import DataType, TimestampType

from caudal.operators.combine import lookup, union_by_name
from caudal.operators.running import running_aggregates
from caudal.operators.versions import top_n_per_key
from caudal.sources.storage import materialize

# For each direction, the sort order of each scan and the running aggregate that tracks the closest report time.
_SCANS_BY_DIRECTION = {
    "backward": [(asc, F.max)],
    "forward": [(desc, F.min)],
    "nearest": [(asc, F.max), (desc, F.min)],
}


def _time_distance(left_col: str, right_col: str, data_type: DataType) -> Column:
    """Return the absolute difference between two time columns.

    Spark subtracts timestamps in the session's local time, which is an hour off across a daylight saving transition,
    so timestamps are subtracted as epoch microseconds.
    """
    if isinstance(data_type, TimestampType):
        return lit(timedelta(microseconds=1)) * F.abs(
            unix_micros(left_col) - unix_micros(right_col)
        )
    return F.abs(col(left_col) - col(right_col))


def asof_join(
    events: DataFrame,
    reports: DataFrame,
    on: Sequence[str],
    event_time: str,
    report_time: str,
    *,
    direction: str = "backward",
    inclusive: bool = True,
    tolerance: timedelta | float | None = None,
    ties: Sequence[Column | str] = (),
) -> DataFrame:
    """Left-join each event to its key's latest report at or before the event time, however old that report is.

    With ``direction`` "forward", the earliest report at or after the event time is used instead. "nearest" uses the
    closer of the two, preferring the earlier on a tie. Reports at exactly the event time match only if ``inclusive``
    is true, and reports further away than ``tolerance`` never match. Times may be dates, timestamps or numbers.

    All added columns come from the same report, including its nulls. They are all null for an event with no match, a
    null key or a null time. If several reports share a key and time, the first in ``ties`` order is used; without
    ``ties``, each produces a row. The two tables must share no columns other than ``on``.

    Only the distinct times of each key are sorted, in range partitions that split large keys, and the last report time
    is forward-filled over them. Events are then equi-joined to the matches. They are never sorted by time or paired
    with earlier reports, and if they have few distinct times, such as days, they aren't shuffled at all.
    """
    if direction not in _SCANS_BY_DIRECTION:
        raise ValueError(f"the direction must be one of {list(_SCANS_BY_DIRECTION)}")
    if shared_cols := set(events.columns) & set(reports.columns) - set(on):
        raise ValueError(
            f"events and reports both have {sorted(shared_cols)}; rename one side's"
        )
    event_points = events.select(
        *on, col(event_time).alias("_at"), lit(True).alias("_asked")
    )
    report_points = reports.select(*on, col(report_time).alias("_at"), report_time)
    timeline = (
        union_by_name([event_points.dropna(), report_points.dropna()])
        .groupBy(*on, "_at")
        .agg(F.max("_asked").alias("_asked"), F.max(report_time).alias(report_time))
    )
    scans = [
        running_aggregates(
            timeline, on, [sort_fn("_at")], {report_time: agg_fn}, inclusive=inclusive
        )
        for sort_fn, agg_fn in _SCANS_BY_DIRECTION[direction]
    ]
    candidates = union_by_name(scans).filter(
        col("_asked") & col(report_time).isNotNull()
    )
    distance = _time_distance("_at", report_time, timeline.schema["_at"].dataType)
    if tolerance is not None:
        candidates = candidates.filter(distance <= lit(tolerance))
    if len(scans) > 1:
        candidates = top_n_per_key(
            candidates, [*on, "_at"], [distance, report_time], 1, "_place"
        )
    if ties:
        reports = top_n_per_key(reports, [*on, report_time], ties, 1, "_place").drop(
            "_place"
        )
    matches = candidates.select(*on, col("_at").alias(event_time), report_time)
    return lookup(
        events,
        materialize(lookup(matches, reports, [*on, report_time], "inner")),
        [*on, event_time],
    )

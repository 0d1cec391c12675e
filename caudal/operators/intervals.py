"""Join, merge and count overlapping integer intervals, such as ranges of days or microseconds."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from caudal.functions.values import null_to_false, sum_columns
from caudal.operators.bounded import collect_distinct_values
from caudal.operators.combine import lookup, union_by_name
from caudal.operators.running import running_aggregates
from caudal.sources.storage import materialize

# Bin widths grow by a factor of eight, up to the largest that fits in 64 bits, giving 22 widths in total.
_BIN_WIDTH_STEP_BITS = 3
_MAX_BIN_WIDTH_BITS = 62


class Span(NamedTuple):
    """A closed interval from ``first`` to ``last``. It is empty if the bounds are reversed or either is null."""

    first: Column
    last: Column

    def is_filled(self) -> Column:
        return self.first <= self.last

    def common(self, other: "Span") -> "Span":
        """Return the intersection of two non-empty spans."""
        return Span(greatest(self.first, other.first), least(self.last, other.last))


def _bin_index(value: Column, width: Column | int) -> Column:
    """Return the index of the bin containing ``value``. Bin 0 covers ``[0, width)``."""
    rounded_up = value % width < 0
    return call_function("div", value.cast("long"), lit(width)) - rounded_up.cast("int")


def _min_bin_width(span: Span) -> Column:
    """Return the smallest bin width no shorter than the span, so that the span covers at most two bins."""
    length = try_subtract(span.last.cast("long"), span.first) + 1.0
    bits = least(
        ceil(log2(length) / _BIN_WIDTH_STEP_BITS) * _BIN_WIDTH_STEP_BITS,
        lit(_MAX_BIN_WIDTH_BITS),
    )
    return when(
        span.is_filled(),
        call_function("shiftleft", lit(1).cast("long"), bits.cast("int")),
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_span: Span,
    right_span: Span,
    bin_width: int | None = None,
) -> DataFrame:
    """Inner-join rows with equal, non-null keys and overlapping spans, returning each pair once.

    A plain range join would compare all pairs of a key's rows in one task. Here each row is exploded into the bins its
    span covers, and the bin becomes part of the join key. Rows are then compared only within a bin, and a hot key is
    spread across its bins. To avoid duplicates, a pair is kept only in the bin where its overlap starts.

    Each span gets a bin width close to its own length, and a pair is joined in the grid of its longer span. A row is
    therefore replicated about twice per width in the other table, even if instants are mixed with open-ended spans.
    Finding those widths takes a pass over both tables. A fixed ``bin_width`` skips that pass and gives the same
    result, but is only efficient for spans at most a few times that long.

    The two tables must share no columns other than ``on``. To count overlaps without generating pairs, use
    ``with_overlap_stats``.
    """

    def get_bin_widths(df: DataFrame, span: Span) -> tuple[Column, list[int]]:
        if bin_width:
            return lit(bin_width), [bin_width]
        return _min_bin_width(span), collect_distinct_values(
            df, _min_bin_width(span)
        ) or [1]

    (left_width, left_widths), (right_width, right_widths) = get_bin_widths(
        left, left_span
    ), get_bin_widths(right, right_span)
    # Each grid is (bin width, left row filter, right row filter). Two shorter spans are never joined in a wide bin.
    grids = [
        (width, left_width == width, right_width <= width)
        for width in left_widths
        if width >= right_widths[0]
    ]
    grids += [
        (width, left_width < width, right_width == width)
        for width in right_widths
        if width > left_widths[0]
    ]
    grid_widths, left_filters, right_filters = zip(*grids, strict=True)
    width = col("_width")

    def explode_bins(
        df: DataFrame, span: Span, grid_filters: Sequence[Column]
    ) -> DataFrame:
        grid_cols = posexplode(array(*map(when, grid_filters, grid_widths))).alias(
            "_grid", "_width"
        )
        bins = sequence(_bin_index(span.first, width), _bin_index(span.last, width))
        return df.select("*", grid_cols).withColumn(
            "_bin", explode(when(span.is_filled(), bins))
        )

    binned_dfs = explode_bins(left, left_span, left_filters), explode_bins(
        right, right_span, right_filters
    ).drop("_width")
    overlap = left_span.common(right_span)
    joined = lookup(*binned_dfs, [*on, "_grid", "_bin"], "inner")
    return joined.filter(
        overlap.is_filled() & (col("_bin") == _bin_index(overlap.first, width))
    ).drop("_grid", "_width", "_bin")


def merge_intervals(
    df: DataFrame, by: Sequence[str], span: Span, gap: int = 0
) -> DataFrame:
    """Merge each group's spans that are at most ``gap`` apart, returning ``first`` and ``last`` of each result.

    Spans that start in the same bin of width ``gap + 1`` are first merged by a partial aggregation. The number of rows
    sorted per group is therefore bounded by the number of bins in its time range, however large the group is.
    """
    binned = (
        df.filter(span.is_filled())
        .groupBy(*by, _bin_index(span.first, gap + 1))
        .agg(F.min(span.first).alias("first"), F.max(span.last).alias("last"))
    )
    window = Window.partitionBy(*by).orderBy("first")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        binned.withColumn("_opens", ~null_to_false(col("first") - prev_max_end <= gap))
        .withColumn("_run", count_if("_opens").over(window))
        .groupBy(*by, "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("_run")
    )


def _with_boundary_values(
    df: DataFrame,
    running_totals: DataFrame,
    by: Sequence[str],
    start: Column,
    end: Column,
) -> DataFrame:
    """Add the running totals of each row's group at ``start`` and ``end``, as ``_start`` and ``_end``."""
    running_totals = materialize(running_totals)
    for name, position in {"_start": start, "_end": end}.items():
        df = lookup(
            df.withColumn("_at", position),
            running_totals.toDF(*by, "_at", name),
            [*by, "_at"],
        )
    return df.drop("_at")


def with_interval_sums(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    span: Span,
    event_time: Column,
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add to each row the sums of ``amounts`` over the events with its key whose ``event_time`` falls in its span.

    Amounts should be integers or decimals, and nulls count as 0. Rows with a null key or an empty span get zeros, and
    events with a null key or time are ignored.

    This is equivalent to a range join followed by a sum, but avoids generating spans times events pairs for a hot key.
    Events are summed per time and then cumulatively per key; a span's total is the difference between its endpoints.
    """
    start, end = (
        when(span.is_filled(), bound)
        for bound in (span.first.cast("long") - 1, span.last.cast("long"))
    )
    query_points = df.select(
        *on, explode(array(start, end)).alias("_at"), lit(True).alias("_asked")
    )
    event_points = events.select(
        *on,
        event_time.cast("long").alias("_at"),
        *[amount.alias(name) for name, amount in amounts.items()]
    )
    points = (
        union_by_name([query_points, event_points])
        .dropna(subset=[*on, "_at"])
        .groupBy(*on, "_at")
        .agg(F.max("_asked").alias("_asked"), *sum_columns(*amounts))
    )
    running_totals = running_aggregates(
        points, on, ["_at"], dict.fromkeys(amounts, F.sum)
    ).filter("_asked")
    df = _with_boundary_values(
        df,
        running_totals.select(*on, "_at", struct(*amounts).alias("reading")),
        on,
        start,
        end,
    )
    totals = {
        name: zeroifnull(col("_end")[name]) - zeroifnull(col("_start")[name])
        for name in amounts
    }
    return df.withColumns(totals).drop("_start", "_end")


def with_overlap_stats(
    df: DataFrame, by: Sequence[str], span: Span, weight: Column
) -> DataFrame:
    """Add statistics on how each span overlaps the others in its group. Rows with a null key or empty span are dropped.

    ``overlaps`` counts the other spans that overlap the row's, and ``overlap_length`` sums the overlaps' lengths.
    ``open_at_start`` counts the other spans that contain the row's start, and ``weight_at_start`` is the sum of their
    integer ``weight``, treating null as 0.

    This is a sweep line that generates no pairs, so cost scales with a group's row count. Running sums over the
    endpoints track the spans opened, spans closed and length covered so far. Each statistic is a difference of totals.
    """
    start, end, weight = (
        span.first.cast("long"),
        span.last.cast("long") + 1,
        zeroifnull(weight),
    )
    df = df.filter(span.is_filled()).dropna(subset=list(by))

    def make_endpoint(position: Column, delta: int) -> Column:
        return struct(
            position.alias("at"),
            lit(delta).alias("open"),
            (weight * delta).alias("weight"),
        )

    endpoints = (
        df.select(*by, inline(array(make_endpoint(start, 1), make_endpoint(end, -1))))
        .groupBy(*by, "at")
        .agg(*sum_columns("open", "weight"), count_if(col("open") > 0).alias("opening"))
        .withColumns(
            {
                "opened": col("opening"),
                "moment": col("open").cast("decimal(18,0)") * col("at"),
            }
        )
    )
    running_totals = running_aggregates(
        endpoints,
        by,
        ["at"],
        dict.fromkeys(["open", "opened", "weight", "moment"], F.sum),
    )
    sweep_state = struct(
        "open",
        "weight",
        (col("opened") - col("opening")).alias("opened_before"),
        (col("opened") - col("open")).alias("closed"),
        (col("open").cast("decimal(18,0)") * col("at") - col("moment")).alias(
            "covered"
        ),
    )
    df = _with_boundary_values(
        df,
        running_totals.select(*by, "at", sweep_state.alias("reading")),
        by,
        start,
        end,
    )
    stats = {
        "overlaps": col("_end.opened_before") - col("_start.closed") - 1,
        "overlap_length": (col("_end.covered") - col("_start.covered")).cast("long")
        - (end - start),
        "open_at_start": col("_start.open") - 1,
        "weight_at_start": col("_start.weight") - weight,
    }
    return df.withColumns(stats).drop("_start", "_end")

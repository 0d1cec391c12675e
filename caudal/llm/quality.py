"""Quality rules whose thresholds adapt to each language and source.

Fixed thresholds tuned for English prose reject German for its long words and a code forum for its symbols. Instead,
each signal gets a quantile sketch per language and source, and a document fails if it falls far outside the quartiles
of its peer group. Unlike a percentile cutoff, these Tukey fences remove nothing from a clean source, and they stay
reliable as long as less than a quarter of a source has the same kind of defect.

Only the sketches are shuffled. Their quartiles, one row per language and source, are joined to the documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_entries,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from caudal.functions.values import evaluate_once
from caudal.llm import sketches
from caudal.llm.expressions import count_matches, non_blank_lines, split_words
from caudal.operators.combine import lookup, union_by_name
from caudal.sources.storage import materialize

WINDOW_WORDS = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

# Grouping keys for each peer group level, from most to least specific.
_PEER_GROUP_KEYS = {
    "of_source": ["lang", "source"],
    "of_language": ["lang"],
    "of_corpus": [],
}


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two statistics. ``least_spread`` is a floor on the interquartile range for low-variance peer groups."""

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.part, self.whole)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.25, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.015),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.015),
    QualitySignal("non_letters", "n_non_letters", "word_chars", 0.02),
    QualitySignal("repeated_lines", "n_dup_lines", "n_lines", 0.07),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` in repeated passages.
    Outlier fences lie ``reach`` interquartile ranges outside the quartiles of at least ``min_peers`` documents.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    reach: float = 6.0
    min_peers: int = 30
    signals: Sequence[QualitySignal] = SIGNALS


def _window_hashes(tokens: Column) -> Column:
    first_words = F.slice(
        tokens, 1, greatest(size(tokens) - (WINDOW_WORDS - 1), lit(0))
    )
    return transform(
        first_words,
        lambda word, i: xxhash64(
            word, *[tokens[i + k] for k in range(1, WINDOW_WORDS)]
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting makes duplicate windows adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, x: acc + x)

    indexed_windows = transform(
        windows, lambda window, i: struct(window.alias("hash"), i.alias("start"))
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return (
        when(
            has_duplicates,
            evaluate_once(
                evaluate_once(sort_array(indexed_windows), find_duplicate_starts),
                count_covered_words,
            ),
        )
        .otherwise(0)
        .cast("long")
    )


def compute_text_statistics(docs: DataFrame, **passthrough: Column) -> DataFrame:
    """Compute the per-row counts used by the quality rules. All counts are 0 for null or empty text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words in
    five-word windows that occur more than once in the text, including the first occurrence. Any ``passthrough``
    columns are included in the output.
    """
    keys = ["doc_id", "lang", "source"]
    extra_cols = [column.alias(name) for name, column in passthrough.items()]
    tokenized = docs.select(
        *keys,
        *extra_cols,
        "text",
        split_words("text").alias("words"),
        non_blank_lines("text").alias("lines"),
    )
    statistics = tokenized.select(
        *keys,
        *passthrough,
        size("words").cast("long").alias("n_words"),
        length(concat_ws("", "words")).cast("long").alias("word_chars"),
        count_matches("text", SYMBOL_PATTERN).alias("n_symbols"),
        count_matches("text", r"\p{Lu}").alias("n_capitals"),
        count_matches("text", r"[^\p{L}\s\p{M}]").alias("n_non_letters"),
        size("lines").cast("long").alias("n_lines"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        _window_hashes(col("words")).alias("windows"),
    )
    return statistics.withColumn(
        "n_repeat_words", _count_repeated_words(col("windows"))
    ).drop("windows")


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = col("n_words")
    return (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )


def sketch_signals(
    statistics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Sketch each ``signal`` and the word count per language and source, over the rows that pass the base rules."""
    values = {signal.name: signal.value() for signal in rules.signals} | {
        "length": col("n_words").cast("double")
    }
    signal_map = create_map(
        *[expr for name, value in values.items() for expr in (lit(name), value)]
    )
    exploded = statistics.filter(~_fails_base_rules(rules)).select(
        "lang", "source", explode(signal_map).alias("signal", "value")
    )
    return sketches.build_sketches(exploded, ["lang", "source", "signal"], "value")


def _compute_peer_quartiles(signal_sketches: DataFrame, min_peers: int) -> DataFrame:
    """Return a signal-to-quartiles map for each peer group of at least ``min_peers`` rows, and for the whole corpus."""
    group_keys = ["lang", "source", "circle"]
    level_sketches = [
        signal_sketches.select(
            *keys, "signal", "bucket", "count", lit(level).alias("circle")
        )
        for level, keys in _PEER_GROUP_KEYS.items()
    ]
    merged = sketches.merge(union_by_name(level_sketches), [*group_keys, "signal"])
    quartiles = sketches.estimate_quantiles(
        merged, [*group_keys, "signal"], {"lower": 0.25, "median": 0.5, "upper": 0.75}
    )
    entries = collect_list(struct("signal", struct("lower", "median", "upper")))
    is_eligible = (col("count") >= min_peers) | (col("circle") == "of_corpus")
    return (
        quartiles.filter(is_eligible)
        .groupBy(*group_keys)
        .agg(map_from_entries(entries).alias("quartiles"))
    )


def _is_outlier(
    signal: QualitySignal, quartiles: Column, iqr_multiplier: float
) -> Column:
    """Check a signal against its fences. Ratios are noisier for short texts, so fences widen with the standard error."""
    lower = quartiles[signal.name]["lower"]
    upper = quartiles[signal.name]["upper"]
    length_factor = sqrt(
        greatest(try_divide(quartiles["length"]["median"], "n_words"), lit(1.0))
    )
    margin = (
        iqr_multiplier
        * length_factor
        * greatest(upper - lower, lit(signal.least_spread))
    )
    too_high = signal.value() > upper + margin
    return (
        too_high | (signal.value() < lower - margin) if signal.two_sided else too_high
    )


def _apply_quality_rules(
    statistics: DataFrame, rules: QualityRules, earlier: DataFrame | None
) -> DataFrame:
    """Materialize the statistics, join them with their peer group quartiles, and evaluate the rules."""
    joined = materialize(statistics)
    signal_sketches = sketch_signals(joined, rules)
    if earlier is not None:
        signal_sketches = signal_sketches.unionByName(earlier)
    quartiles = materialize(_compute_peer_quartiles(signal_sketches, rules.min_peers))
    for level, keys in _PEER_GROUP_KEYS.items():
        level_quartiles = quartiles.filter(col("circle") == level).select(
            *keys, col("quartiles").alias(level)
        )
        joined = (
            lookup(joined, level_quartiles, keys, nulls_match=True)
            if keys
            else joined.withColumn(level, level_quartiles.scalar())
        )

    violations = [
        when(_is_outlier(signal, coalesce(*_PEER_GROUP_KEYS), rules.reach), signal.name)
        for signal in rules.signals
    ]
    return (
        joined.withColumns(
            {
                "base_failed": _fails_base_rules(rules),
                "outlying": concat_ws(",", *violations),
            }
        )
        .withColumn("kept", ~col("base_failed") & (col("outlying") == ""))
        .drop(*_PEER_GROUP_KEYS)
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return each row's statistics with ``base_failed``, the comma-separated ``outlying`` signals, and ``kept``.

    ``docs`` requires ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored. ``earlier`` accepts saved
    output of ``sketch_signals``, so that the thresholds for a new crawl also reflect previous crawls.

    A source with too few documents falls back to the merged sketches of its language, and a language with too few to
    those of the whole corpus. A null language or source forms its own group. Null and empty texts fail the base rules.
    A value exactly on a fence passes. Rows with duplicate or null ids are each counted and evaluated, long texts are
    never truncated, and empty input returns no rows.
    """
    return _apply_quality_rules(compute_text_statistics(docs), rules, earlier)


def filter_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged.

    Statistics are computed once and materialized alongside the texts. A list of rejected rows would grow with the
    corpus, and joining against it would shuffle all the texts.
    """
    return (
        _apply_quality_rules(
            compute_text_statistics(docs, row=struct("*")), rules, earlier
        )
        .filter("kept")
        .select("row.*")
    )

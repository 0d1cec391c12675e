"""Mix sources to target weights using systematic sampling.

Within a source, the cumulative sum of expected copies assigns each document an interval. One random offset shifts all
the intervals, and a document is emitted once per integer in its interval. Each document therefore gets its expected
count rounded up or down, whereas independent draws could miss a small source's target by a wide margin. Documents are
ordered by size, which keeps the sampled word count within one longest document of the target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from caudal.llm.expressions import WORD_PATTERN, count_matches
from caudal.llm.shelves import IndexedRowStore
from caudal.operators.combine import lookup
from caudal.operators.numbering import with_row_number
from caudal.operators.running import running_aggregates
from caudal.sources.storage import materialize

# Sum expected copies as decimals so that the results don't depend on partition boundaries.
_COPIES = "decimal(18,12)"
_SUM_OF_COPIES = "decimal(30,12)"


@dataclass(frozen=True)
class MixConfig:
    """Sampling configuration for a source mix.

    ``weights`` is either a mapping from source to weight, with unlisted sources weighted 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last. The mix has ``scale`` times the corpus word count, but
    no source is repeated more than ``max_repeats`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_repeats: int = 3
    seed: int = 42

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale, self.max_repeats) < 0:
            raise ValueError(
                "a mix needs weights, and neither they, its scale nor its repeats may be negative"
            )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    round_robin = lit([float(weight) for weight in weights])[
        (col("place") - 1) % len(weights)
    ]
    return (
        with_row_number(sources, "place", [asc_nulls_last("source")])
        .withColumn("weight", round_robin)
        .drop("place")
    )


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``weight`` and the ``target`` word count to rows of ``source`` and ``source_size``.

    Words that a source can't supply within ``max_repeats`` are redistributed to the other sources by weight, until no
    source exceeds its cap.
    """
    weighted = materialize(_with_weights(sources, config.weights))
    max_words = col("source_size") * float(config.max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= words_per_weight * col("weight")
        remaining_words = config.scale * F.sum("source_size") - F.sum(
            when(is_capped, max_words).otherwise(0.0)
        )
        next_estimate = weighted.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return weighted.withColumn(
                "target", least(max_words, words_per_weight * col("weight"))
            )
        words_per_weight = next_estimate


def _size_metric_columns() -> list[Column]:
    row_key = struct("doc_id", "source", xxhash64("text").alias("text"))
    return [
        row_key.alias("row_key"),
        col("source"),
        count_matches("text", WORD_PATTERN).alias("size"),
    ]


def _sample_copies(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``copies`` to materialized size metrics. ``address`` breaks ties, so duplicate rows can span partitions."""
    targets = compute_source_targets(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0)).cast(
        _COPIES
    )
    with_targets = lookup(doc_sizes, targets, ["source"], nulls_match=True).withColumn(
        "reached", expected_copies
    )

    sort_keys = ["size", xxhash64(lit(config.seed), "row_key"), "row_key", "address"]
    offset = (pmod(xxhash64(lit(config.seed), "source"), lit(2**32)) / 2**32).cast(
        _COPIES
    )
    interval_end = col("reached").cast(_SUM_OF_COPIES) + offset
    cumulative = running_aggregates(
        with_targets, ["source"], sort_keys, {"reached": F.sum}
    )
    return cumulative.withColumn(
        "copies",
        (floor(interval_end) - floor(interval_end - expected_copies)).cast("long"),
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``size`` in words, its source's size and ``target``, its ``copies`` and the words ``taken``.

    ``docs`` requires ``doc_id``, ``text`` and ``source``; other columns are ignored. A null source forms its own group,
    null text has size 0, and a source with no words gets no copies. Documents of equal size are ordered by a seeded
    hash, so results are deterministic on any cluster. Duplicate rows and rows with null ids are sampled individually,
    so even a source made up of one duplicated row meets its target. Long texts are never truncated, and empty input
    returns no rows.
    """
    doc_sizes = materialize(
        docs.select(
            *_size_metric_columns(), monotonically_increasing_id().alias("address")
        )
    )
    return _sample_copies(doc_sizes, config).select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "copies",
        "source",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Emit each row as many times as ``plan_mix`` specifies, with all columns unchanged, including the id."""
    row_store = IndexedRowStore(docs, *_size_metric_columns())
    return row_store.emit(_sample_copies(row_store.index, config))

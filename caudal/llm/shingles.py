"""Build each document's word shingle set, ranked by ascending document frequency.

Prefix filtering depends on this order: the prefix of an original text then contains only shingles unique to it, so it
generates no candidate pairs. Unique shingles cannot contribute to any intersection either, so they are only counted,
and only shared shingles are passed downstream.

The text is scanned twice and never shuffled. The first pass finds hot shingles, which are frequent enough to skew a
single task. The second routes every other shingle to the task that computes its exact document frequency.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm import batches
from caudal.llm.sketches import approx_top_k
from caudal.sources.storage import materialize, releasing_shuffles

HOT_SHINGLE_MIN_COUNT = 8
MAX_HOT_SHINGLES = 2**18

_SERIAL_BITS = 56


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as a flat array of non-negative hashes, and the shingle count per text.

    A text with fewer than ``shingle_words`` words yields a single shingle containing all of them.
    """
    word_hashes, word_counts = batches.hash_words(texts)
    positions = batches.segment_positions(word_counts)
    window_hashes = np.zeros_like(word_hashes)
    for lag in range(shingle_words):
        window_hashes = batches.mix64(
            window_hashes + np.where(positions >= lag, np.roll(word_hashes, lag), 0)
        )
    is_shingle = positions >= np.repeat(
        np.minimum(word_counts, shingle_words) - 1, word_counts
    )
    shingles = window_hashes[is_shingle] & np.iinfo(np.int64).max
    doc_indices = np.repeat(np.arange(len(texts)), word_counts)[is_shingle]
    for doc_shingles in np.split(shingles, batches.find_run_starts(doc_indices)):
        doc_shingles.sort()
    distinct_indices = batches.find_run_starts(doc_indices, shingles)
    return shingles[distinct_indices], np.bincount(
        doc_indices[distinct_indices], minlength=len(texts)
    )


def _profile_shingles(docs: DataFrame, shingle_words: int) -> tuple[int, pa.Table]:
    """Return the number of entries to shuffle, and the hot shingles with a lower bound on their ``documents`` count.

    Any other shingle has fewer than ``HOT_SHINGLE_MIN_COUNT`` entries per block, plus at most ``1 / MAX_HOT_SHINGLES``
    of all entries.
    """

    def count_hot_shingles(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in batches.rebatch_by_text_size(record_batches):
            shingles, counts = np.unique(
                build_shingle_sets(block["text"], shingle_words)[0], return_counts=True
            )
            is_hot = counts >= HOT_SHINGLE_MIN_COUNT
            doc_freqs = np.append(counts[is_hot], counts.sum() + len(block))
            yield pa.record_batch(
                {"shingle": np.append(shingles[is_hot], -1), "documents": doc_freqs}
            )

    partial_counts = docs.mapInArrow(
        count_hot_shingles, "shingle bigint, documents bigint"
    )
    total_counts = materialize(
        partial_counts.groupBy("shingle").agg(F.sum("documents").alias("documents"))
    )
    # The sentinel shingle -1 holds the total entry count and sorts first.
    top_shingles = (
        approx_top_k(total_counts, "documents", MAX_HOT_SHINGLES + 1)
        .toArrow()
        .sort_by("shingle")
    )
    return sum(top_shingles["documents"][:1].to_pylist()), top_shingles[1:]


def build_ranked_shingle_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each document's ``doc_id``, shingle set ``size`` and ``shared`` shingles as ranks in ascending order.

    Each rank identifies one shingle, and rarer shingles rank lower. ``shared`` is empty if the shared fraction of the
    set is below ``threshold``, since such a document cannot match any other. Ids must be unique and no value may be null.
    """
    spark = docs.sparkSession
    num_entries, hot_shingles = _profile_shingles(docs, shingle_words)
    num_destinations = batches.estimate_num_destinations(spark, num_entries)
    router = batches.ShuffleRouter(num_destinations)
    hot_broadcast = spark.sparkContext.broadcast(
        {name: hot_shingles[name].to_numpy() for name in hot_shingles.column_names}
    )

    def route_shingles(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Route shingles as 48-bit entries, enough to distinguish the million or so shingles at one destination.

        Hot shingles (by their index in the hot list) and each document's set size are encoded as negative entries,
        whose shuffle keys are salted with the document id.
        """
        for block in batches.rebatch_by_text_size(record_batches):
            shingles, sizes = build_shingle_sets(block["text"], shingle_words)
            doc_ids = block["doc_id"].to_numpy()
            hot_indices = batches.lookup_indices(
                shingles, hot_broadcast.value["shingle"]
            )
            owner = np.append(np.repeat(doc_ids, sizes), doc_ids)
            entries = np.append(
                np.where(hot_indices < 0, shingles >> 16, ~hot_indices),
                ~(MAX_HOT_SHINGLES + sizes),
            )
            shuffle_keys = np.append(shingles, sizes)
            shuffle_keys[entries < 0] = batches.mix64((entries + owner)[entries < 0])
            high = (entries >> 16).astype(np.int32)
            low = entries.astype(np.int16)
            yield router.parcels(
                shuffle_keys % num_destinations, owner=owner, high=high, low=low
            )

    def rank_shingles(
        destination: int, owner: np.ndarray, high: np.ndarray, low: np.ndarray
    ) -> pa.RecordBatch:
        """Assign ranks with a log-frequency bucket in the high bits and a globally unique serial number in the rest."""
        entries = high.astype(np.int64) << 16 | low.view(np.uint16)
        distinct, inverse, doc_freqs = np.unique(
            entries, return_inverse=True, return_counts=True
        )
        is_size = ~distinct >= MAX_HOT_SHINGLES
        is_hot = (distinct < 0) & ~is_size
        doc_freqs[is_hot] = hot_broadcast.value["documents"][~distinct[is_hot]]
        serial = np.where(
            is_hot,
            ~distinct,
            MAX_HOT_SHINGLES
            + np.cumsum(doc_freqs > 1) * num_destinations
            + destination,
        )
        freq_bucket = (2 * np.log2(doc_freqs)).astype(np.int64)
        ranks = np.where(
            is_size, distinct + MAX_HOT_SHINGLES, freq_bucket << _SERIAL_BITS | serial
        )
        keep_mask = ((doc_freqs > 1) | is_size)[inverse]
        return router.parcels(
            batches.mix64(owner[keep_mask]) % num_destinations,
            owner=owner[keep_mask],
            rank=ranks[inverse[keep_mask]],
        )

    def assemble_sets(
        _destination: int, owner: np.ndarray, rank: np.ndarray
    ) -> pa.RecordBatch:
        """Group ranks by document. The set size is encoded as a negative value, so it sorts before the ranks."""
        order = np.lexsort((rank, owner))
        owner, rank = owner[order], rank[order]
        starts = batches.find_run_starts(owner)
        sizes = ~rank[starts]
        shared_counts = np.diff(starts, append=len(owner)) - 1
        meets_threshold = (
            shared_counts * threshold.denominator >= sizes * threshold.numerator
        )
        ranks = batches.to_list_array(
            rank[np.repeat(meets_threshold, shared_counts + 1) & (rank >= 0)],
            shared_counts * meets_threshold,
        )
        return pa.record_batch(
            {"doc_id": owner[starts], "size": sizes, "shared": ranks}
        )

    routed_df = docs.mapInArrow(
        route_shingles, router.schema(owner="bigint", high="int", low="smallint")
    )
    ranked_df = router.deliver(
        routed_df, rank_shingles, router.schema(owner="bigint", rank="bigint")
    )
    with releasing_shuffles(spark):
        return materialize(
            router.deliver(
                ranked_df,
                assemble_sets,
                "doc_id bigint, size bigint, shared array<bigint>",
            )
        )

"""Cluster spelling variants using neighbourhood generation over a reduced alphabet.

The number of strings within one edit of a word is about twice its length times the alphabet size, so letters are first
hashed to a few symbols (Boytsov, "Indexing methods for approximate dictionary searching", 2011). Words that are one
edit apart stay within one edit after reduction, so the following steps produce no false negatives:

1. Hash each reduced word to a 64-bit key, from which the key of each edit can be derived in constant time.
2. Join the edit keys to the vocabulary keys. Most match no word, so a Bloom filter drops them before the join.
3. Verify the candidate pairs on their original letters, keeping only each word's match count and best match.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    regexp_extract_all,
    right,
    sequence,
    struct,
    when,
)

from caudal.functions.values import sum_columns
from caudal.llm import batches
from caudal.llm.expressions import ascii_lower, null_to_empty
from caudal.operators.combine import lookup, union_by_name
from caudal.sources.storage import materialize

# ASCII letters and the last quarter of Latin-1 (U+00C0 to U+00FF).
LETTERS = "A-Za-zÀ-ÿ"
# Code points are hashed into this many slots, and each slot is then mapped to a symbol.
LETTER_SLOTS = 1_024
# Candidate alphabet sizes. On natural text, sixteen symbols are almost as selective as the full alphabet.
ALPHABET_SIZES = range(8, 17)
# The Bloom filter has one 64-bit cell per two words, up to 32 MiB. Overfilling only lets more false positives through.
MOST_SIEVE_CELLS = 2**22
# Up to this length, it is cheapest to replicate a word for each neighbour key and compare it letter by letter.
SHORT_WORD_LENGTH = 64

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


@dataclass(frozen=True)
class SpellingRules:
    """Settings for clustering spelling variants.

    Words need at least ``min_length`` letters and ``min_count`` occurrences. A canonical form must be at least
    ``dominance`` times as frequent as its variant.

    ``symbols`` is the reduced alphabet size and does not affect results. More symbols generate more neighbours but
    fewer false positives. The default is the smallest size that gives about one false positive per word, so denser
    vocabularies get larger alphabets.
    """

    min_length: int = 7
    min_count: int = 2
    dominance: int = 10
    symbols: int | None = None

    def __post_init__(self):
        n_symbols = ALPHABET_SIZES.start if self.symbols is None else self.symbols
        if min(self.min_length, self.min_count, n_symbols) < 1 or self.dominance < 2:
            raise ValueError(
                "a form must be at least twice as frequent, and the other settings at least 1"
            )


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Texts are never truncated, and null or empty texts yield no words. Rows are not deduplicated, regardless of id.
    Other columns are ignored.
    """
    words = regexp_extract_all(
        null_to_empty("text"), lit(f"[{letters}]{{{min_length},}}"), 0
    )
    return docs.select("doc_id", explode(words).alias("word")).withColumn(
        "word", ascii_lower("word")
    )


def _letter_slots(words: pa.Array) -> np.ndarray:
    return (
        np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
        % LETTER_SLOTS
    )


def _balance_alphabet(
    slot_counts: Sequence[tuple[int, int]], n_symbols: int
) -> tuple[np.ndarray, float]:
    """Return a frequency-balanced mapping from slots to symbols, and the probability that two letters collide."""
    alphabet = np.ones(LETTER_SLOTS, np.uint64)
    symbol_counts = np.zeros(n_symbols)
    for count, slot in sorted(slot_counts, reverse=True):
        alphabet[slot] = symbol_counts.argmin() + 1
        symbol_counts[symbol_counts.argmin()] += count
    return alphabet, np.square(symbol_counts / max(symbol_counts.sum(), 1)).sum()


def _estimate_collisions(
    length_counts: Mapping[int, int], collision_prob: float
) -> float:
    """Estimate the number of candidate pairs among random words, given the number of words of each length."""
    return sum(
        n_words
        * (
            n_words * length
            + 2 * length_counts.get(length + 1, 0) * (length + 1) * collision_prob
        )
        * collision_prob ** (length - 1)
        for length, n_words in length_counts.items()
    )


def _build_reduced_alphabet(vocabulary: DataFrame, n_symbols: int | None) -> np.ndarray:
    """Map each letter slot to a symbol, numbered from 1.

    Random collisions grow quadratically with the vocabulary size, and determine the default alphabet size.
    """

    def count_slots(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            counts = np.bincount(_letter_slots(batch["word"]))
            yield pa.record_batch(
                {"slot": np.flatnonzero(counts), "uses": counts[counts > 0]}
            )

    slot_totals = (
        vocabulary.select("word")
        .mapInArrow(count_slots, "slot bigint, uses bigint")
        .groupBy("slot")
        .agg(*sum_columns("uses"))
    )
    slot_counts = slot_totals.select("uses", "slot").collect()
    length = F.length("word")
    length_counts = dict(
        vocabulary.filter(length <= SHORT_WORD_LENGTH).groupBy(length).count().collect()
    )
    for size in [n_symbols] if n_symbols else ALPHABET_SIZES:
        alphabet, collision_prob = _balance_alphabet(slot_counts, size)
        if _estimate_collisions(length_counts, collision_prob) <= sum(
            length_counts.values()
        ):
            break
    return alphabet


class _ReducedWords:
    """A batch of words over the reduced alphabet, each keyed by a polynomial hash of its symbols modulo 2**64.

    Each word ends in a sentinel symbol 0, which leaves the key unchanged and provides a position for appending.
    """

    def __init__(self, words: pa.Array, alphabet: np.ndarray):
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.owner = np.repeat(np.arange(len(words)), lengths + 1)
        symbols = np.insert(alphabet[_letter_slots(words)], np.cumsum(lengths), 0)
        self._weight = np.cumprod(np.full(lengths.max() + 1, _HASH_BASE, np.uint64))[
            batches.segment_positions(lengths + 1)
        ]
        self._term = symbols * self._weight
        ends = np.cumsum(lengths + 1) - 1
        prefix_sums = np.cumsum(self._term)
        self._after = prefix_sums[ends][self.owner] - prefix_sums
        self.keys = (self._after + self._term)[ends - lengths]

    def edits(self, n_symbols: int) -> Iterator[np.ndarray]:
        """Yield the keys for one deletion, substitution or insertion at each position, including the original key."""
        prefix_hash = self.keys[self.owner] - self._term - self._after
        yield prefix_hash + self._after * np.uint64(_HASH_BASE_INVERSE)
        for symbol in np.arange(1, n_symbols + 1, dtype=np.uint64):
            yield prefix_hash + symbol * self._weight + self._after
            yield prefix_hash + symbol * self._weight + (
                self._term + self._after
            ) * np.uint64(_HASH_BASE)


def _bloom_positions(keys: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter cell and the mask of its two bits. ``n_cells`` must be a power of two."""
    hashes = batches.mix64(keys)
    return (hashes >> 12) & (n_cells - 1), 1 << (hashes & 63) | 1 << (
        (hashes >> 6) & 63
    )


def _with_keys(vocabulary: DataFrame, alphabet: np.ndarray, n_cells: int) -> DataFrame:
    def hash_words(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            keys = _ReducedWords(batch["word"], alphabet).keys.view(np.int64)
            cell, bits = _bloom_positions(keys, n_cells)
            yield pa.record_batch(
                {
                    "word": batch["word"],
                    "n": batch["n"],
                    "key": keys,
                    "cell": cell,
                    "bits": bits,
                }
            )

    return vocabulary.mapInArrow(
        hash_words, "word string, n bigint, key bigint, cell bigint, bits bigint"
    )


def find_candidate_pairs(vocabulary: DataFrame, n_symbols: int | None) -> DataFrame:
    """Pair each ``word`` once with every ``other`` within one edit after reduction, whose count is ``other_n``."""
    alphabet = _build_reduced_alphabet(vocabulary, n_symbols)
    n_cells = min(2 ** (vocabulary.count() // 2).bit_length(), MOST_SIEVE_CELLS)
    keyed = materialize(_with_keys(vocabulary, alphabet, n_cells))
    cell_masks = keyed.groupBy("cell").agg(bit_or("bits")).toArrow()
    bits = np.zeros(n_cells, np.int64)
    bits[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    bloom_filter = vocabulary.sparkSession.sparkContext.broadcast(bits)

    def generate_neighbour_keys(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            reduced = _ReducedWords(batch["word"], alphabet)
            hits = []
            for keys in reduced.edits(int(alphabet.max())):
                cell, mask = _bloom_positions(keys, n_cells)
                is_hit = bloom_filter.value[cell] & mask == mask
                hits.append(
                    pa.table(
                        {
                            "owner": reduced.owner[is_hit],
                            "key": keys[is_hit].view(np.int64),
                        }
                    )
                )
            keys_by_word = (
                pa.concat_tables(hits)
                .group_by("owner", use_threads=False)
                .aggregate([("key", "distinct")])
            )
            yield from pa.table(batch).take(keys_by_word["owner"]).append_column(
                "near", keys_by_word["key_distinct"]
            ).to_batches()

    def explode_neighbours(words: DataFrame) -> DataFrame:
        with_neighbours = words.mapInArrow(
            generate_neighbour_keys, "word string, own_key bigint, near array<bigint>"
        )
        return with_neighbours.select("word", "own_key", explode("near").alias("key"))

    words = keyed.select("word", col("key").alias("own_key"))
    is_short = F.length("word") <= SHORT_WORD_LENGTH
    # Long words have many neighbours, so semi-join on the keys first and replicate the word only for keys that exist.
    existing_keys = lookup(
        explode_neighbours(words.filter(~is_short)).drop("word"),
        keyed.select("key"),
        ["key"],
        "left_semi",
    )
    long_word_neighbours = lookup(
        existing_keys.distinct(), words.filter(~is_short), ["own_key"], "inner"
    )
    other_words = keyed.select(
        "key", col("word").alias("other"), col("n").alias("other_n")
    )
    return lookup(
        union_by_name(
            [explode_neighbours(words.filter(is_short)), long_word_neighbours]
        ),
        other_words,
        ["key"],
        "inner",
    )


def is_one_edit_apart(word: Column, other: Column) -> Column:
    """Check whether two words differ by exactly one inserted, deleted or substituted code point.

    Spark's ``levenshtein`` takes quadratic time, so long words use a binary search for the common prefix instead.
    """
    min_length = least(F.length(word), F.length(other))
    max_length = greatest(F.length(word), F.length(other))

    def extend_prefix(prefix_length: Column, bit: Column) -> Column:
        next_length = prefix_length + call_function("shiftleft", lit(1), bit)
        prefixes_match = (next_length <= min_length) & (
            left(word, next_length) == left(other, next_length)
        )
        return when(prefixes_match, next_length).otherwise(prefix_length)

    def suffixes_match(prefix_length: Column) -> Column:
        return (prefix_length < max_length) & (
            right(word, max_length - prefix_length - 1)
            == right(other, max_length - prefix_length - 1)
        )

    long_word_match = (max_length - min_length <= 1) & aggregate(
        sequence(lit(30), lit(0)), lit(0), extend_prefix, suffixes_match
    )
    return when(
        max_length <= SHORT_WORD_LENGTH, levenshtein(word, other, 1) == 1
    ).otherwise(long_word_match)


def _resolve_roots(word_forms: DataFrame, dominance: int) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a canonical form, using pointer jumping.

    Each iteration doubles the number of hops followed. The highest word count bounds the chain length.
    """
    pointers = word_forms.select("word", col("form").alias("root")).dropna()
    max_chain_length = math.log(word_forms.agg(F.max("n")).first()[0] or 1, dominance)
    for _ in range(math.ceil(math.log2(max(max_chain_length, 1)))):
        next_hop = lookup(pointers, pointers.toDF("root", "next"), ["root"])
        pointers = materialize(
            next_hop.select("word", coalesce("next", "root").alias("root"))
        )
    return pointers


def cluster_spelling_variants(
    occurrences: DataFrame, rules: SpellingRules = SpellingRules()
) -> DataFrame:
    """Return each ``word`` with its canonical ``form``, ``root``, and the counts ``n``, ``n_near`` and ``form_n``.

    ``occurrences`` has one row per occurrence of a ``word``, as returned by ``extract_words``. Two words are neighbours
    if their edit distance is exactly one. A word's form is its most frequent neighbour, with ties broken by code point
    order, provided that neighbour is at least ``dominance`` times as frequent; otherwise it is null. The root is the
    end of the chain of forms, or the word itself if it has no form. ``n`` and ``form_n`` are the frequencies of the
    word and its form, and ``n_near`` is the number of neighbours.

    Words are never truncated. Null, empty, short and rare words are excluded, both from the output and as neighbours.
    Duplicate rows are each counted, other columns are ignored, and empty input returns no rows.
    """
    counts = (
        occurrences.filter(F.length("word") >= rules.min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocabulary = materialize(counts.filter(col("n") >= rules.min_count))
    verified_pairs = find_candidate_pairs(vocabulary, rules.symbols).filter(
        is_one_edit_apart(col("word"), col("other"))
    )
    best_match = F.min(
        struct(
            -col("other_n"), col("other").alias("form"), col("other_n").alias("form_n")
        )
    )
    neighbour_stats = verified_pairs.groupBy("word").agg(
        F.count("*").alias("n_near"), best_match.alias("best")
    )

    dominant_match = when(col("best.form_n") >= rules.dominance * col("n"), col("best"))
    with_matches = lookup(vocabulary, neighbour_stats, ["word"]).withColumn(
        "best", dominant_match
    )
    word_forms = materialize(
        with_matches.fillna(0, "n_near").select(
            "word", "n", "n_near", "best.form", "best.form_n"
        )
    )
    with_roots = lookup(
        word_forms, _resolve_roots(word_forms, rules.dominance), ["word"]
    )
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

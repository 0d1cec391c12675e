"""Score texts with a word n-gram model whose counts are stored in a log-frequency Bloom filter.

A text is tokenized into words, with A-Z lowercased, followed by an end token. With ``c`` for counts and
``distinct(h)`` for the number of distinct tokens seen after a context ``h``, the model interpolates

    P(w)     = (c(w) + 0.5) / (tokens + 0.5 * (distinct tokens + 1))
    P(w | h) = trust * (max(c(h w) - D, 0) + D * distinct(h) * P(w | shorter h)) / c(h) + (1 - trust) * P(w | shorter h)

This is absolute discounting with ``D = 0.75``; an unseen context backs off to ``P(w | shorter h)``. The filter holds
every n-gram in the training corpus, including singletons. A training text therefore benefits from its own n-grams,
and its score shouldn't be compared with that of a held-out text.

The filter grows with the corpus, so it is broadcast one bounded-size slice at a time. Texts are read once and
materialized as blocks of token ids. Each block's distinct keys are partitioned by slice, so a slice is probed only with
its own keys and the work scales linearly. The probe results, a few bits each, are then grouped with their block for
scoring.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    log10,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from caudal.llm import batches, bloom
from caudal.llm.expressions import null_to_empty
from caudal.llm.sketches import approx_top_k
from caudal.operators.combine import lookup, union_by_name
from caudal.sources.storage import (
    materialize,
    passing_scratch,
    read_parquet_or_empty,
    releasing_shuffles,
    replace_table,
    new_scratch_path,
)

# A shard covers about a million tokens. Each token adds at most three entries, so a slice stays below 150 MB.
SHARDS_PER_SLICE = 32
COMMON_WORDS = 2**18
DISCOUNT = 0.75
PSEUDO_COUNT = 0.5

_END, _START = 1, 2
_STATISTICS_FIELDS = {"key": "bigint", "count": "bigint"}
_PACKED_SLICE_SCHEMA = "block bigint, slice int, packed binary"
_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>"


@dataclass(frozen=True)
class CorpusStats:
    """Document, token and distinct token counts of a training corpus."""

    documents: int
    tokens: int
    different_tokens: int

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + PSEUDO_COUNT) / (
            self.tokens + PSEUDO_COUNT * (self.different_tokens + 1)
        )


@dataclass(frozen=True)
class NgramModel:
    """A fitted model: Bloom filter ``shards`` (destination, bits, slice) and the exact ``vocabulary`` (word, count)."""

    order: int
    totals: CorpusStats
    shard_count: int
    shards: DataFrame
    vocabulary: DataFrame


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, lengths = batches.hash_words(texts)
    return np.insert(words, np.cumsum(lengths), _END), lengths + 1


def _hash_contexts(
    tokens: np.ndarray, lengths: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the hash of each token's preceding context, for context lengths 1 to ``order - 1``."""
    positions = batches.segment_positions(lengths)
    context = np.zeros_like(tokens)
    for lag in range(1, order):
        context = batches.mix64(
            context + np.where(positions >= lag, np.roll(tokens, lag), _START)
        )
        yield context


def _hash_ngram(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Hash a context and its next token. 32 bits of the token hash are enough to distinguish tokens within a context."""
    return batches.mix64(~context + token.astype(np.int32))


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in batches.rebatch_by_text_size(batch_iter):
            yield pa.record_batch(
                list(np.unique(_tokenize(block["text"])[0], return_counts=True)),
                ["word", "count"],
            )

    return (
        texts.mapInArrow(count_partition, "word bigint, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _count_ngrams(
    texts: DataFrame, order: int, router: batches.ShuffleRouter
) -> DataFrame:
    """Return n-gram counts and partial counts of each context's distinct successors, routed by shard."""
    num_shards = router.count

    def emit_partial_counts(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in batches.rebatch_by_text_size(batch_iter):
            tokens, lengths = _tokenize(block["text"])
            for context in _hash_contexts(tokens, lengths, order):
                ngrams = _hash_ngram(context, tokens)
                idx, counts = batches.sum_by_key(ngrams, np.ones(len(ngrams), np.int8))
                token = tokens[idx].astype(np.int32)
                count = counts.astype(np.int32)
                yield router.parcels(
                    bloom.get_shard_ids(ngrams[idx], num_shards),
                    context=context[idx],
                    token=token,
                    count=count,
                )

    def merge_counts(
        _destination: int, context: np.ndarray, token: np.ndarray, count: np.ndarray
    ) -> pa.RecordBatch:
        ngrams = _hash_ngram(context, token)
        idx, counts = batches.sum_by_key(ngrams, count)
        contexts, num_successors = np.unique(context[idx], return_counts=True)
        key = np.append(ngrams[idx], contexts)
        return router.parcels(
            bloom.get_shard_ids(key, num_shards),
            key=key,
            count=np.append(counts, num_successors),
        )

    partial_counts = texts.mapInArrow(
        emit_partial_counts, router.schema(context="bigint", token="int", count="int")
    )
    return router.deliver(
        partial_counts, merge_counts, router.schema(**_STATISTICS_FIELDS)
    )


def fit_language_model(docs: DataFrame, order: int = 2) -> NgramModel:
    """Count the n-grams of up to ``order`` tokens in the ``text`` column and build their Bloom filter.

    Null text is treated as empty, duplicate rows are each counted, and other columns are ignored. Empty input produces
    a model with an empty vocabulary that scores every text 0.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    texts = docs.select(null_to_empty("text").alias("text"))
    with releasing_shuffles(docs.sparkSession):
        vocabulary = materialize(_count_words(texts))
    doc_count = F.sum(when(col("word") == _END, col("count")))
    totals = CorpusStats(
        *(
            value or 0
            for value in vocabulary.agg(doc_count, F.sum("count"), F.count("*")).first()
        )
    )
    num_shards = batches.estimate_num_destinations(
        docs.sparkSession, totals.tokens * (order - 1) + totals.different_tokens
    )
    router = batches.ShuffleRouter(num_shards)

    def route_word_counts(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            words = batch["word"].to_numpy()
            yield router.parcels(
                bloom.get_shard_ids(words, num_shards),
                key=words,
                count=batch["count"].to_numpy(),
            )

    def build_filter_shard(
        destination: int, key: np.ndarray, count: np.ndarray
    ) -> pa.RecordBatch:
        idx, counts = batches.sum_by_key(key, count)
        bits = bloom.build_shard(key[idx], counts)
        return pa.record_batch({"destination": [destination], "bits": [bits.tobytes()]})

    word_counts = vocabulary.mapInArrow(
        route_word_counts, router.schema(**_STATISTICS_FIELDS)
    )
    statistics = _count_ngrams(texts, order, router).union(word_counts)
    shards_df = router.deliver(
        statistics, build_filter_shard, "destination bigint, bits binary"
    )
    sliced_df = shards_df.withColumn(
        "slice", floor(col("destination") / SHARDS_PER_SLICE)
    ).hint("rebalance", "slice")
    with releasing_shuffles(docs.sparkSession):
        return NgramModel(
            order, totals, num_shards, materialize(sliced_df, ["slice"]), vocabulary
        )


def _build_token_blocks(texts: DataFrame) -> DataFrame:
    """Materialize one row per ``block`` of texts, with its ``doc_ids`` and its compressed tokens in ``packed``."""

    def tokenize_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in batches.rebatch_by_text_size(batch_iter):
            tokens, lengths = _tokenize(block["text"])
            encoded = pa.array(tokens).dictionary_encode()
            words = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy()
            packed = batches.compress_arrays(words=words, codes=codes, lengths=lengths)
            yield pa.record_batch(
                {
                    "doc_ids": batches.to_list_array(block["doc_id"], [len(block)]),
                    "packed": [packed],
                }
            )

    blocks = texts.mapInArrow(
        tokenize_partition, "doc_ids array<bigint>, packed binary"
    )
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


class _TokenBlock:
    """A decoded block: its ``tokens``, text ``lengths``, and filter lookup ``keys`` sorted by shard and tag."""

    def __init__(self, packed: pa.Scalar, order: int, shards: int):
        arrays = batches.from_bytes(packed)
        self.tokens = arrays["words"][arrays["codes"]]
        self.lengths = arrays["lengths"]
        self._asked = [(arrays["words"], arrays["codes"])]
        for context in _hash_contexts(self.tokens, self.lengths, order):
            for encoded in (
                pa.array(keys).dictionary_encode()
                for keys in (context, _hash_ngram(context, self.tokens))
            ):
                self._asked.append(
                    (encoded.dictionary.to_numpy(), encoded.indices.to_numpy())
                )
        keys = np.concatenate([distinct_keys for distinct_keys, _ in self._asked])
        self._order = np.argsort(
            (bloom.get_shard_ids(keys, shards) << 32) + bloom.get_key_tags(keys)
        )
        self.keys = keys[self._order]

    def counts(self, levels: np.ndarray) -> list[np.ndarray]:
        """Convert the filter levels of ``keys`` to per-token counts: unigram first, then context and n-gram per order."""
        counts = np.empty(len(levels))
        counts[self._order] = bloom.estimate_counts(levels)
        parts = np.split(
            counts,
            np.cumsum(
                [len(distinct_keys) for distinct_keys, _ in self._asked[:-1]]
            ).astype(int),
        )
        return [
            part[codes] for part, (_, codes) in zip(parts, self._asked, strict=True)
        ]


def _build_probes(blocks: DataFrame, order: int, shards: int) -> DataFrame:
    """Materialize each block's lookup keys, partitioned by ``slice``. Tags are sorted, so they are delta-encoded."""

    def emit_probes(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            for block_id, packed in zip(
                batch["block"].to_pylist(), batch["packed"], strict=True
            ):
                keys = _TokenBlock(packed, order, shards).keys
                slice_ids, shard_offsets = np.divmod(
                    bloom.get_shard_ids(keys, shards).astype(np.int32), SHARDS_PER_SLICE
                )
                starts = batches.find_run_starts(slice_ids)
                runs = (
                    np.split(values, starts[1:])
                    for values in (np.int8(shard_offsets), bloom.get_key_tags(keys))
                )
                payloads = [
                    batches.compress_arrays(
                        shard=shard, steps=np.diff(tags, prepend=np.int32(0))
                    )
                    for shard, tags in zip(*runs, strict=True)
                ]
                yield pa.record_batch(
                    {
                        "block": [block_id] * len(starts),
                        "slice": slice_ids[starts],
                        "packed": payloads,
                    }
                )

    return materialize(
        blocks.drop("doc_ids")
        .mapInArrow(emit_probes, _PACKED_SLICE_SCHEMA)
        .hint("rebalance", "slice"),
        ["slice"],
    )


def _probe_filter_slice(
    probes: DataFrame, model: NgramModel, slice_id: int, path: str
) -> None:
    """Broadcast one filter slice, write the levels returned for its probes, and destroy the broadcast."""
    shards = model.shards.filter(col("slice") == slice_id).toArrow()
    indexed_shards = zip(
        shards["destination"].to_numpy() % SHARDS_PER_SLICE,
        shards["bits"].to_pylist(),
        strict=True,
    )
    filter_slice = bloom.merge_shards(
        indexed_shards, SHARDS_PER_SLICE, shards["bits"].nbytes
    )
    slice_bc = probes.sparkSession.sparkContext.broadcast(filter_slice)

    def probe_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            decoded_probes = map(batches.from_bytes, batch["packed"])
            results = (
                bloom.probe_levels(
                    slice_bc.value, p["shard"], p["steps"].cumsum(dtype=np.int32)
                )
                for p in decoded_probes
            )
            yield batch.set_column(
                2,
                "packed",
                pa.array(
                    [batches.compress_arrays(levels=levels) for levels in results]
                ),
            )

    results_df = probes.filter(col("slice") == slice_id).mapInArrow(
        probe_partition, _PACKED_SLICE_SCHEMA
    )
    replace_table(results_df.drop("slice"), f"{path}/slice={slice_id}")
    slice_bc.destroy()


class _BlockScorer:
    """Scores a block of texts from its Bloom filter probe results."""

    def __init__(self, model: NgramModel, trust: float):
        self._order = model.order
        self._totals = model.totals
        self._shards = model.shard_count
        self._trust = trust
        top_words = approx_top_k(model.vocabulary, "count", COMMON_WORDS).toArrow()
        word_counts = top_words["word"].to_numpy(), np.append(
            top_words["count"].to_numpy(), 0
        )
        self._common = model.vocabulary.sparkSession.sparkContext.broadcast(word_counts)

    def _probabilities(
        self, lengths: np.ndarray, counts: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return each token's interpolated probability.

        N-gram counts are capped at the counts of their parts, which removes most of the filter's false positives.
        """
        ngram_count = np.minimum(counts[0], self._totals.tokens)
        prob = self._totals.word_probability(ngram_count)
        is_first_token = batches.segment_positions(lengths) == 0
        for raw_successors, raw_count in zip(counts[1::2], counts[2::2], strict=True):
            context_count = np.where(
                is_first_token, self._totals.documents, np.roll(ngram_count, 1)
            )
            successors = np.minimum(raw_successors, context_count)
            ngram_count = np.minimum(
                raw_count,
                np.where(
                    successors > 0,
                    np.minimum(ngram_count, context_count - successors + 1),
                    0,
                ),
            )
            discounted = (
                np.maximum(ngram_count - DISCOUNT, 0) + DISCOUNT * successors * prob
            ) / np.maximum(context_count, 1)
            prob = np.where(
                successors > 0,
                self._trust * discounted + (1 - self._trust) * prob,
                prob,
            )
        return prob

    def score(self, group: pa.Table) -> pa.Table:
        """Score one block. Uncommon words count as unseen in the base score and are listed in ``rare`` to be added later."""
        *result_rows, block_row = pc.sort_indices(group["slice"]).to_pylist()
        block = _TokenBlock(group["packed"][block_row], self._order, self._shards)
        counts = block.counts(
            np.concatenate(
                [batches.from_bytes(group["packed"][i])["levels"] for i in result_rows]
            )
        )
        tokens, lengths = block.tokens, block.lengths
        starts = np.cumsum(lengths) - lengths
        common_words, common_counts = self._common.value
        exact_counts = common_counts[batches.lookup_indices(tokens, common_words)]
        n_known = np.add.reduceat(exact_counts > 0, starts, dtype=np.int64)
        return pa.table(
            {
                "doc_id": group["doc_ids"][block_row].values,
                "n_tokens": lengths,
                "n_known": n_known,
                "base_score": np.add.reduceat(
                    np.log10(self._totals.word_probability(exact_counts)), starts
                ),
                "score": np.add.reduceat(
                    np.log10(self._probabilities(lengths, counts)), starts
                ),
                "rare": batches.to_list_array(
                    tokens[exact_counts == 0], lengths - n_known
                ),
            }
        )


def _add_rare_word_scores(scores: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Complete the base score by joining the words that were too rare to broadcast against the full vocabulary."""
    scores = materialize(scores.withColumn("row", monotonically_increasing_id()))
    gain = log10(col("count") / PSEUDO_COUNT + 1).cast("decimal(18,15)")
    matched_words = lookup(
        scores.select("row", explode("rare").alias("word")),
        vocabulary,
        ["word"],
        "inner",
    )
    gains = matched_words.groupBy("row").agg(
        F.count("*").alias("found"), F.sum(gain).cast("double").alias("gain")
    )
    return lookup(scores.drop("rare"), gains, ["row"]).select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("found")).alias("n_known"),
        (col("base_score") + zeroifnull("gain")).alias("base_score"),
        "score",
    )


def score_documents(
    docs: DataFrame, model: NgramModel, trust: float = 0.6
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the full text, regardless of length. ``base_score`` is the unigram
    log10 probability from exact counts, and ``n_known`` is the number of tokens seen in training. A score well above
    the base score means the word order resembles the training corpus.

    Null or empty text consists of the end token only. Rows with duplicate or null ids are each scored, other columns
    are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    scorer = _BlockScorer(model, trust)

    def score_block(group: pa.Table) -> pa.Table:
        return scorer.score(group)

    with releasing_shuffles(spark):
        blocks = _build_token_blocks(
            docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
        )
        results_path = new_scratch_path(spark)
        with passing_scratch(spark):
            probes = _build_probes(blocks, model.order, model.shard_count)
            for slice_id in range(-(-model.shard_count // SHARDS_PER_SLICE)):
                _probe_filter_slice(probes, model, slice_id, results_path)
        grouped = union_by_name(
            [blocks, read_parquet_or_empty(spark, results_path, _PACKED_SLICE_SCHEMA)]
        ).groupBy("block")
        return _add_rare_word_scores(
            grouped.applyInArrow(score_block, _SCORES_SCHEMA), model.vocabulary
        )

"""Exact token counts, including for documents too long to encode in a single call.

A tokenizer needs about a hundred times a text's size in memory, and one oversized document would make its task a
straggler. Such documents are split into overlapping chunks, which are distributed across the cluster and encoded with
offsets. Tokens near a chunk's edges may be wrong, so adjacent chunks are merged at a stable boundary in their overlap:
a position where both have a token boundary and the tokenizer provably restarts. A common boundary alone is not enough,
since in a long run of one letter two chunks can agree and both be misaligned. If an overlap has no stable boundary, the
document is retried with wider overlaps until, in the worst case, a single chunk covers the whole text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count,
    lead,
    length,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    try_element_at,
    when,
)

from caudal.llm.batches import rebatch_by_text_size
from caudal.llm.encoders import Encoder
from caudal.llm.expressions import null_to_empty
from caudal.operators.combine import lookup, union_by_name
from caudal.sources.storage import materialize

WIDENING = 8

_PASSTHROUGH_SCHEMA = "doc_id bigint, n_bytes bigint"


def _count_unchunked(texts: DataFrame, encoder: Encoder) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            counts = pa.array(
                [len(token_ids) for token_ids in encoder.encode(batch["text"])]
            )
            yield batch.drop_columns("text").append_column("n_tokens", counts)

    return texts.mapInArrow(count_batches, f"{_PASSTHROUGH_SCHEMA}, n_tokens bigint")


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into chunks that ``start`` every ``stride`` code points and extend ``overlap`` into the next."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            full_texts = batch["text"].to_pylist()
            stops = [max(len(text) - overlap, 1) for text in full_texts]
            chunks = [
                (i, start)
                for i, stop in enumerate(stops)
                for start in range(0, stop, stride)
            ]
            row_indices, starts = zip(*chunks, strict=True)
            chunk_texts = pa.array(
                [
                    full_texts[i][start : start + stride + overlap]
                    for i, start in chunks
                ],
                batch["text"].type,
            )
            passthrough = batch.drop_columns("text").take(list(row_indices))
            yield passthrough.append_column("start", pa.array(starts)).append_column(
                "text", chunk_texts
            )

    return texts.mapInArrow(
        split_batches, f"{_PASSTHROUGH_SCHEMA}, row bigint, start bigint, text string"
    )


def _stable_boundaries(
    restart_positions: list[int], offsets: np.ndarray, overlap_start: int
) -> list[tuple[int, int]]:
    """Return ``(position, preceding token count)`` for each tokenizer restart position that is a token boundary.

    Positions are relative to ``overlap_start``.
    """
    positions = np.array(restart_positions, np.int64)
    n_ended = np.searchsorted(offsets[:, 1], positions + overlap_start, side="right")
    n_started = np.searchsorted(offsets[:, 0], positions + overlap_start, side="left")
    return list(
        zip(
            positions[n_ended == n_started].tolist(),
            n_ended[n_ended == n_started].tolist(),
            strict=True,
        )
    )


def _encode_chunks(
    chunks: DataFrame, encoder: Encoder, stride: int, overlap: int
) -> DataFrame:
    """Count each chunk's ``tokens`` and find the stable boundaries in its ``head`` and ``tail`` overlaps."""

    def encode_chunk(text: str) -> tuple:
        offsets = np.array(encoder.offsets(text), np.int64).reshape(-1, 2)
        head_restarts = encoder.fresh_starts(text[:overlap])
        tail_restarts = encoder.fresh_starts(text[stride:])
        return (
            len(offsets),
            _stable_boundaries(head_restarts, offsets, 0),
            _stable_boundaries(tail_restarts, offsets, stride),
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        boundary_map_type = pa.map_(pa.int32(), pa.int32())
        for batch in rebatch_by_text_size(batches):
            token_counts, heads, tails = zip(
                *map(encode_chunk, batch["text"].to_pylist()), strict=True
            )
            yield (
                batch.drop_columns("text")
                .append_column("tokens", pa.array(token_counts))
                .append_column("head", pa.array(heads, boundary_map_type))
                .append_column("tail", pa.array(tails, boundary_map_type))
            )

    schema = f"{_PASSTHROUGH_SCHEMA}, row bigint, start bigint, tokens bigint, head map<int,int>, tail map<int,int>"
    return chunks.repartition("row", "start").mapInArrow(encode_batches, schema)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum chunk counts into each document's ``n_tokens``, or null if any overlap has no common stable boundary."""
    with_next_head = chunks.withColumn(
        "next_head", lead("head").over(Window.partitionBy("row").orderBy("start"))
    )
    boundary = array_min(array_intersect(map_keys("tail"), map_keys("next_head")))
    net_tokens = try_element_at("tail", boundary) - try_element_at(
        "next_head", boundary
    )
    chunk_tokens = when(col("next_head").isNull(), col("tokens")).otherwise(net_tokens)
    all_aligned = count(chunk_tokens) == count("*")
    return with_next_head.groupBy("row", "doc_id", "n_bytes").agg(
        when(all_aligned, F.sum(chunk_tokens)).alias("n_tokens")
    )


def count_tokens(
    docs: DataFrame, encoder: Encoder, chunk_chars: int = 32_768, overlap: int = 128
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens``, as if each text were encoded in one call.

    Texts longer than ``chunk_chars`` code points are chunked. Null and empty texts have zero bytes and tokens. Rows
    with duplicate or null ids are each counted, other columns are ignored, and empty input returns no rows.
    """
    if min(chunk_chars, overlap) < 1:
        raise ValueError("chunk_chars and overlap must be at least 1")
    n_bytes = octet_length(null_to_empty("text")).cast("long")
    texts = docs.select(
        col("doc_id").cast("long"),
        n_bytes.alias("n_bytes"),
        null_to_empty("text").alias("text"),
    )
    is_oversized = (col("n_bytes") > chunk_chars) & (length("text") > chunk_chars)
    results = [_count_unchunked(texts.filter(~is_oversized), encoder)]
    pending = oversized = materialize(
        texts.filter(is_oversized).withColumn("row", monotonically_increasing_id())
    )
    while True:
        stride = max(chunk_chars, 2 * overlap)
        merged = materialize(
            _merge_chunk_counts(
                _encode_chunks(
                    _split_into_chunks(pending, stride, overlap),
                    encoder,
                    stride,
                    overlap,
                )
            )
        )
        results.append(merged.filter(col("n_tokens").isNotNull()).drop("row"))
        failed = merged.filter(col("n_tokens").isNull()).select("row")
        if failed.isEmpty():
            return union_by_name(results)
        pending = lookup(oversized, failed, ["row"], "left_semi")
        overlap = overlap * WIDENING

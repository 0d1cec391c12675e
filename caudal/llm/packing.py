"""Pack tokenized documents into fixed-length training windows.

Each document is first split into as many full windows as possible. The remainder is placed as one piece using the
sum-of-squares rule (Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006): an array counts the open
windows at each fill level, and the piece goes where it minimizes the sum of the squared counts. This keeps a few
windows open at every level, so most pieces find an exact fit.

The algorithm is online, so each task packs its own documents as it tokenizes them and no shuffle is needed.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from caudal.llm.batches import rebatch_by_text_size
from caudal.llm.encoders import Encoder
from caudal.llm.expressions import null_to_empty

ID_BYTES = 4
TOKENS_IN_OPEN_WINDOWS = 2**24
TOKENS_PER_BATCH = 2**20

_SEGMENT_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")


class Piece(NamedTuple):
    """A contiguous span of token ``ids`` at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class SumOfSquaresPacker:
    """Online bin packer that tracks partially filled windows by fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int64)
        self.tokens = 0
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def best_level(self, length: int) -> int:
        """Return the best fill level for a piece of ``length`` tokens, or 0 for a new window. Ties go to the fullest."""
        open_counts = self.levels[: self.capacity - length + 1]
        cost_delta = 2 * (self.levels[length:] - open_counts + 1)
        # Empty and full windows aren't counted, so only one of the two squares changes at either end.
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][open_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece and return its window if the window is now full."""
        level = self.best_level(len(piece.ids))
        window = self._windows[level].pop() if level else []
        self.levels[level] -= bool(level)
        window.append(piece)
        level += len(piece.ids)
        self.tokens += len(piece.ids)
        if level == self.capacity:
            self.tokens -= level
            return window
        self._windows[level].append(window)
        self.levels[level] += 1
        return None

    def close(self, least_gap: int) -> Iterator[list[Piece]]:
        """Flush the open windows, splitting the emptiest to fill gaps of at least ``least_gap`` in the others."""
        pending = deque(window for level in self._windows for window in level)
        while pending:
            window = pending.pop()
            gap = self.capacity - sum(len(piece.ids) for piece in window)
            while pending and gap >= least_gap:
                head, remainder = pending[0].pop().cut(gap)
                window.append(head)
                gap -= len(head.ids)
                if len(remainder.ids):
                    pending[0].append(remainder)
                elif not pending[0]:
                    pending.popleft()
            yield window


def pack_sequences(
    documents: Iterable[Piece], capacity: int, least_gap: int
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents into windows, flushing open windows early if they buffer too many tokens."""
    packer = SumOfSquaresPacker(capacity)
    for remainder in documents:
        while len(remainder.ids) >= capacity:
            full_piece, remainder = remainder.cut(capacity)
            yield [full_piece]
        # Copy the ids, because a view would keep the whole document in memory while the window is open.
        if len(remainder.ids) and (
            window := packer.place(remainder._replace(ids=remainder.ids.copy()))
        ):
            yield window
        if packer.tokens > TOKENS_IN_OPEN_WINDOWS:
            yield from packer.close(least_gap)
            packer = SumOfSquaresPacker(capacity)
    yield from packer.close(least_gap)


def _to_record_batch(
    windows: list[list[Piece]], capacity: int, pad_id: int
) -> pa.RecordBatch:
    ids = np.full((len(windows), capacity), pad_id, "<u4")
    token_counts, pieces = [], []
    for row, window in zip(ids, windows, strict=True):
        *offsets, end = accumulate((len(piece.ids) for piece in window), initial=0)
        row[:end] = np.concatenate([piece.ids for piece in window])
        token_counts.append(end)
        placements = zip(window, offsets, strict=True)
        pieces.append(
            [
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
                for piece, offset in placements
            ]
        )
    pieces_array = pa.array(
        pieces, pa.list_(pa.struct([(name, pa.int64()) for name in _SEGMENT_FIELDS]))
    )
    return pa.record_batch(
        {
            "token_ids": [row.tobytes() for row in ids],
            "n_tokens": token_counts,
            "pieces": pieces_array,
        }
    )


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
    least_gap: int = 16,
) -> DataFrame:
    """Return one row per training sequence, with ``sequence_id``, ``token_ids``, ``n_tokens`` and ``pieces``.

    ``token_ids`` holds ``capacity`` little-endian 32-bit ids, padded after the first ``n_tokens``. Each piece records
    its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` ids, and its ``offset`` in the
    sequence. Every document ends with ``end_id``, and each of its tokens belongs to exactly one piece. At the end of a
    partition, the emptiest windows are split to fill gaps of at least ``least_gap`` in the others.

    Null or empty text consists of the end id only. Rows with duplicate or null ids are each packed, other columns are
    ignored, and empty input returns no rows. Documents are sorted within partitions, so task retries are deterministic.
    Sequence ids are unique but not consecutive. Even a very long text is encoded in full within a single task.
    """
    if min(capacity, least_gap) < 1:
        raise ValueError("capacity and least_gap must be at least 1")

    def encode_documents(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for block in rebatch_by_text_size(batch_iter):
            for doc_id, ids in zip(
                block["doc_id"].to_pylist(), encoder.encode(block["text"]), strict=True
            ):
                yield Piece(doc_id, 0, len(ids) + 1, np.append(ids, np.uint32(end_id)))

    def pack_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        windows = pack_sequences(encode_documents(batch_iter), capacity, least_gap)
        while chunk := list(islice(windows, TOKENS_PER_BATCH // capacity + 1)):
            yield _to_record_batch(chunk, capacity, pad_id)

    piece_schema = ", ".join(f"{name}: bigint" for name in _SEGMENT_FIELDS)
    return (
        docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            pack_partition,
            f"token_ids binary, n_tokens bigint, pieces array<struct<{piece_schema}>>",
        )
        .select(monotonically_increasing_id().alias("sequence_id"), "*")
    )

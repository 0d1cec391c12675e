"""Executor-side utilities for Arrow batches: word hashing and bulk shuffling of numeric data.

A corpus has one shingle or n-gram per word, and a Spark row for each would be several times the size of the text.
Entries are instead shuffled as *packed rows*: one row of arrays per block of documents and ``destination`` (a logical
partition). The number of destinations scales to keep each near ``ENTRIES_PER_DESTINATION``, so task memory doesn't grow
with the corpus. When there are too many destinations for a block to fill a packed row for each, a two-stage shuffle
repacks the entries in intermediate partitions (hubs).
"""

import ctypes
import gc
import io
import math
import platform
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from caudal.session import SHUFFLE_PARTITIONS

BLOCK_BYTES = 4 * 2**20
ENTRIES_PER_DESTINATION = 1_000_000
# A block has about a million entries, so this fan-out leaves about a hundred per packed row.
MOST_FAN_OUT = 10_000


def release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused, and each allocator would otherwise retain its peak."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches into blocks of about ``BLOCK_BYTES`` of non-null ``text``. Documents are never split."""
    release_memory()
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(
            [*find_run_starts(end_offsets // BLOCK_BYTES), len(batch)]
        ):
            yield batch.slice(start, stop - start)
    release_memory()


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column changes value, including index 0."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct key, return the index of one occurrence and the sum of its counts."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return order[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)


def lookup_indices(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, a bijection that distributes them uniformly."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of each ASCII-lowercased word, in order, and the word count of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    ).view(np.int64)
    token_ids = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[token_ids]
    doc_indices = pc.list_parent_indices(tokens).to_numpy()[is_word]
    return hashes[token_ids[is_word]], np.bincount(doc_indices, minlength=len(texts))


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, for concatenated segments of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def compress_arrays(**arrays: np.ndarray) -> bytes:
    """Serialize large signed integer arrays into one compressed blob that Spark treats as opaque binary.

    Each array is byte-shuffled (all first bytes, then all second bytes, and so on) so that small values compress well.
    """
    buffer = io.BytesIO()
    np.savez(
        buffer,
        **{
            name: np.copy(array[:, None].view(np.uint8).T, "C")
            for name, array in arrays.items()
        },
    )
    return zstandard.compress(buffer.getvalue(), 1)


def from_bytes(packed: pa.Scalar) -> Mapping[str, np.ndarray]:
    """Deserialize the arrays written by ``compress_arrays``."""
    archive = np.load(io.BytesIO(zstandard.decompress(packed.as_buffer())))
    return {
        name: byte_planes.T.ravel().view(f"<i{len(byte_planes)}")
        for name, byte_planes in archive.items()
    }


def estimate_num_destinations(spark: SparkSession, num_entries: int) -> int:
    """Return a destination count that bounds entries per destination and is at least the shuffle partition count."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)),
        -(-num_entries // ENTRIES_PER_DESTINATION),
    )


def _pack_by_destination(
    destinations: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    starts = find_run_starts(destinations[order])
    arrays = {
        name: to_list_array(column[order], np.diff(starts, append=len(order)))
        for name, column in columns.items()
    }
    return pa.record_batch(
        {"destination": destinations[order[starts]].astype(np.int64), **arrays}
    )


def _unpack_columns(table: pa.Table) -> dict[str, np.ndarray]:
    return {
        name: pc.list_flatten(table[name]).to_numpy() for name in table.column_names[1:]
    }


class ShuffleRouter:
    """Routes packed rows to ``count`` destinations.

    Above ``MOST_FAN_OUT`` destinations, the shuffle has two stages: entries first go to one of ``sqrt(count)`` hubs,
    each serving about as many destinations. Each hub is salted into groups that receive about as many entries as one
    destination, and each group repacks its entries by final destination.
    """

    def __init__(self, count: int):
        self.count = count
        self._hubs = math.isqrt(count) if count > MOST_FAN_OUT else None

    def parcels(
        self, destinations: np.ndarray, **columns: np.ndarray
    ) -> pa.RecordBatch:
        """Pack entries into one row per next hop (destination or hub), with one array per column."""
        if not self._hubs:
            return _pack_by_destination(destinations, **columns)
        index_in_hub, hub = np.divmod(destinations, self._hubs)
        return _pack_by_destination(
            hub, onward=index_in_hub.astype(np.int32), **columns
        )

    def schema(self, **columns: str) -> str:
        """Return the DDL schema of packed rows with the given element types."""
        columns = {"onward": "int", **columns} if self._hubs else columns
        return ", ".join(
            [
                "destination bigint",
                *(f"{name} array<{dtype}>" for name, dtype in columns.items()),
            ]
        )

    def deliver(
        self, packed_df: DataFrame, func: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Shuffle packed rows and call ``func(destination, **columns)`` once per destination with all its entries."""

        def repack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            entries = _unpack_columns(table)
            return pa.table(
                _pack_by_destination(
                    entries.pop("onward").astype(np.int64) * self._hubs
                    + key[0].as_py(),
                    **entries,
                )
            )

        def unpack_and_apply(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            return pa.table(func(key[0].as_py(), **_unpack_columns(table)))

        if self._hubs:
            salt = pmod(xxhash64(*packed_df.columns), lit(self._hubs))
            packed_df = packed_df.groupBy("destination", salt).applyInArrow(
                repack, packed_df.drop("onward").schema
            )
        return packed_df.groupBy("destination").applyInArrow(unpack_and_apply, schema)

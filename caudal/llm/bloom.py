"""A log-frequency Bloom filter that stores approximate counts of 64-bit keys in a few bytes each.

A key with count ``c`` is inserted once per level up to ``1 + floor(log2(c))``. A lookup probes successive levels
until the first miss (Talbot and Osborne, "Smoothed Bloom filter language models", 2007). The level is never
underestimated. About 1% of lookups overestimate it by one level, 0.01% by two, and so on.

The filter consists of shards that are built independently, each sized for its own keys. All bits of an entry are in
one 64-bit word, so a probe costs one memory access. Within a shard, a key is identified by a 32-bit tag, which is
enough to distinguish it from the million other keys there.
"""

from collections.abc import Iterable

import numpy as np

from caudal.llm.batches import mix64

BITS_PER_ENTRY = 12
BITS_PER_KEY = 4
MAX_LEVEL = 63


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each key."""
    return keys % num_shards


def get_key_tags(keys: np.ndarray) -> np.ndarray:
    """Return the 32-bit tag that identifies each key within its shard."""
    return (keys >> 32).astype(np.int32)


def _locate_bits(
    tags: np.ndarray, level: int, num_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bitmask of each tag at this level, in a shard of ``num_words`` words."""
    hashes = mix64(tags.astype(np.int64) << 8 | level)
    mask = np.zeros_like(hashes)
    for bit in range(BITS_PER_KEY):
        mask |= 1 << ((hashes >> (6 * bit)) & 63)
    return (((hashes >> 32) & 0x7FFFFFFF) * num_words) >> 31, mask


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a shard's bit array from distinct keys and their counts. Keys with a count of 0 take no space."""
    levels = np.frexp(counts)[1]
    bits = np.zeros(
        int(levels.sum(dtype=np.int64)) * BITS_PER_ENTRY // 64 + 1, np.int64
    )
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(bits, *_locate_bits(get_key_tags(keys), level, len(bits)))
    return bits


def merge_shards(
    shards: Iterable[tuple[int, bytes]], num_shards: int, total_bytes: int
) -> dict[str, np.ndarray]:
    """Merge ``(shard_id, data)`` pairs into a filter with ``num_shards`` shards. Missing shards are empty."""
    bits = np.zeros(total_bytes // 8 + 1, np.int64)
    starts = np.zeros(num_shards, np.int64)
    num_words = np.ones(num_shards, np.int64)
    offset = 1
    for shard_id, data in shards:
        starts[shard_id], num_words[shard_id] = offset, len(data) // 8
        offset += num_words[shard_id]
        bits[starts[shard_id] : offset] = np.frombuffer(data, np.int64)
    return {"bits": bits, "starts": starts, "words": num_words}


def probe_levels(
    bloom: dict[str, np.ndarray], shard_ids: np.ndarray, tags: np.ndarray
) -> np.ndarray:
    """Return the number of consecutive levels, starting at 1, at which each key is present."""
    starts = bloom["starts"][shard_ids]
    num_words = bloom["words"][shard_ids]
    levels = np.zeros(len(tags), np.int8)
    active = np.arange(len(tags))
    for level in range(1, MAX_LEVEL + 1):
        word_index, mask = _locate_bits(tags[active], level, num_words[active])
        active = active[bloom["bits"][starts[active] + word_index] & mask == mask]
        if not len(active):
            break
        levels[active] = level
    return levels


def estimate_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate each count as the geometric mean of its level's count bounds, or 0 for level 0."""
    all_levels = np.arange(MAX_LEVEL + 1.0)
    return np.sqrt(2 ** (all_levels - 1) * (2**all_levels - 1))[levels]

"""Exact maximum inner product search using norm buckets and coordinate pruning.

Implements LEMP (Teflioudi, Gemulla and Mykytiuk, "LEMP: fast retrieval of large entries in a matrix product",
2015). Rows are bucketed by norm. Within a bucket, an anchor's score threshold translates to a maximum angle between
the anchor and a row, which bounds each coordinate of the row's unit vector to a range. The bucket keeps a sorted list
per coordinate, so the ranges for the anchor's few largest coordinates are contiguous slices of those lists, and inner
products are only computed for rows that fall in all of them.

Rows are hash-partitioned into shards and anchors into blocks, both of bounded size. Each task searches one shard for
one block and returns the top k per anchor. Anchors are only co-partitioned with rows that could match them, so the
cost of a same-label search is each label's anchor count times its row count.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from caudal.functions.values import sum_columns
from caudal.llm import batches
from caudal.llm.vectors import l2_normalize, to_matrix
from caudal.operators.combine import lookup, union_by_name
from caudal.operators.versions import top_n_per_key
from caudal.session import get_parallelism
from caudal.sources.storage import materialize

# Vector norms must be below the square root of this limit, so that all scores stay within it.
SCORE_LIMIT = 2**62
VALUES_PER_SIDE = 2**22
FOCUS_COORDINATES = 4
ROWS_PER_BUCKET = range(32, 1_024)
BUCKET_NORM_RATIO = 0.9

_ANCHOR_BATCH_SIZE = 256
_TOLERANCE = 1e-6
_NO_SCORE = np.iinfo(np.int64).min


class NormBucket:
    """Rows with similar norms, indexed by one sorted list per coordinate of their unit vectors."""

    def __init__(self, vectors: np.ndarray):
        norms = np.linalg.norm(vectors, axis=1)
        coordinates = l2_normalize(vectors).T
        self._shortest = norms.min()
        self._longest = norms.max()
        order = np.argsort(coordinates)
        # Concatenate the lists with increasing value offsets, so that a single binary search covers all of them.
        self._offsets = 4 * np.arange(len(order))
        self._lists = (
            np.take_along_axis(coordinates, order, 1) + self._offsets[:, None]
        ).ravel()
        self._places = np.argsort(order).astype(np.int16)

    def candidates(self, anchors: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a mask of the rows that might reach each anchor's score threshold, with no false negatives."""
        n_rows = self._places.shape[1]
        norm_products = np.linalg.norm(anchors, axis=1) * np.where(
            thresholds > 0, self._longest, self._shortest
        )
        min_cosine = (
            np.divide(
                thresholds,
                norm_products,
                out=np.where(thresholds > 0, np.inf, -1),
                where=norm_products > 0,
            )
            - _TOLERANCE
        )
        mask = np.zeros((len(anchors), n_rows), bool)
        is_feasible = min_cosine <= 1

        unit_anchors = l2_normalize(anchors[is_feasible])
        max_angle = np.arccos(np.maximum(min_cosine[is_feasible, None], -1))
        focus_dims = np.argsort(-np.abs(unit_anchors))[:, :FOCUS_COORDINATES]
        angles = np.arccos(np.take_along_axis(unit_anchors, focus_dims, 1).clip(-1, 1))
        bounds = (
            np.cos(np.minimum(angles + max_angle, np.pi)) - _TOLERANCE,
            np.cos(np.maximum(angles - max_angle, 0)) + _TOLERANCE,
        )
        start, stop = (
            np.searchsorted(self._lists, bound + self._offsets[focus_dims])
            - focus_dims * n_rows
            for bound in bounds
        )
        ranks = self._places[focus_dims]
        mask[is_feasible] = (
            (ranks >= np.int16(start)[..., None]) & (ranks < np.int16(stop)[..., None])
        ).all(axis=1)
        return mask


def bucket_by_norm(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row indices of each bucket, largest norms first, since those raise the score thresholds fastest."""
    norms = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-norms)
    while len(order):
        n_similar = np.count_nonzero(
            norms[order[: ROWS_PER_BUCKET.stop]] >= BUCKET_NORM_RATIO * norms[order[0]]
        )
        bucket, order = np.split(order, [max(n_similar, ROWS_PER_BUCKET.start)])
        yield np.sort(bucket)


def _exact_inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute exact integer inner products, using the much faster float64 path when no rounding can occur."""
    score_bound = math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (anchors, rows)
    )
    dtype = np.float64 if score_bound < 2**52 else np.int64
    return (anchors.astype(dtype) @ rows.astype(dtype).T).astype(np.int64)


class _TopKAccumulator:
    """Running top-k rows for each anchor and score band. Unused band slots accept no rows."""

    def __init__(self, bands: pa.ChunkedArray, count: int):
        band_counts = pc.list_value_length(bands).to_numpy()
        flat_bands = pc.list_flatten(bands)
        self.lowest, self.highest = np.full(
            (2, len(band_counts), band_counts.max(initial=1)), SCORE_LIMIT
        )
        used_slots = np.repeat(
            np.arange(len(band_counts)), band_counts
        ), batches.segment_positions(band_counts)
        self.lowest[used_slots], self.highest[used_slots] = (
            bound.to_numpy() for bound in flat_bands.flatten()
        )
        self.scores, self.ids = np.full((2, *self.lowest.shape, count), _NO_SCORE)

    def needed(self, anchor_idx: np.ndarray) -> np.ndarray:
        """Return the minimum score a row needs to enter the top k of each band."""
        return np.maximum(self.lowest[anchor_idx], self.scores[anchor_idx, :, -1])

    def offer(
        self, anchor_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge new scores into the top k of the given anchors. ``ids`` must be ascending so ties go to the lower id."""
        batch_idx = np.arange(len(anchor_idx))
        count = self.scores.shape[-1]
        for band, thresholds in enumerate(self.needed(anchor_idx).T):
            is_eligible = (scores >= thresholds[:, None]) & (
                scores <= self.highest[anchor_idx, band, None]
            )
            remaining = np.where(is_eligible, scores, _NO_SCORE)
            candidates = [(self.scores[anchor_idx, band], self.ids[anchor_idx, band])]
            for _ in range(min(count, is_eligible.sum(axis=1).max(initial=0))):
                best_idx = remaining.argmax(axis=1)
                candidates.append(
                    (remaining[batch_idx, best_idx, None], ids[best_idx, None])
                )
                remaining[batch_idx, best_idx] = _NO_SCORE
            merged_scores, merged_ids = map(np.hstack, zip(*candidates, strict=True))
            top_k_idx = (
                batch_idx[:, None],
                np.lexsort((merged_ids, ~merged_scores))[:, :count],
            )
            self.scores[anchor_idx, band], self.ids[anchor_idx, band] = (
                merged_scores[top_k_idx],
                merged_ids[top_k_idx],
            )


def _search_tile(tile: pa.Table, count: int, same_label: bool) -> pa.Table:
    tile = tile.sort_by("vec_id")
    vectors = to_matrix(tile["vector"])
    ids = tile["vec_id"].to_numpy()
    labels = tile["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_anchor = pc.is_valid(tile["bands"]).to_numpy()
    anchors = np.flatnonzero(is_anchor)
    rows = np.flatnonzero(~is_anchor)
    top_k = _TopKAccumulator(tile["bands"].take(anchors), count)
    for bucket_rows in (rows[bucket] for bucket in bucket_by_norm(vectors[rows])):
        bucket = NormBucket(vectors[bucket_rows])
        for start in range(0, len(anchors), _ANCHOR_BATCH_SIZE):
            batch = anchors[start : start + _ANCHOR_BATCH_SIZE]
            is_candidate = bucket.candidates(
                vectors[batch], top_k.needed(start + np.arange(len(batch))).min(axis=1)
            )
            is_candidate &= (
                (labels[batch, None] == labels[bucket_rows]) == same_label
            ) & (ids[batch, None] != ids[bucket_rows])
            active_anchors = np.flatnonzero(is_candidate.any(axis=1))
            active_rows = np.flatnonzero(is_candidate.any(axis=0))
            scores = _exact_inner_products(
                vectors[batch[active_anchors]], vectors[bucket_rows[active_rows]]
            )
            scores[~is_candidate[np.ix_(active_anchors, active_rows)]] = _NO_SCORE
            top_k.offer(start + active_anchors, scores, ids[bucket_rows[active_rows]])
    filled_slots = anchor_idx, band_idx, _ = np.nonzero(top_k.scores != _NO_SCORE)
    columns = [
        ids[anchors[anchor_idx]],
        band_idx,
        top_k.ids[filled_slots],
        top_k.scores[filled_slots],
    ]
    return pa.table(columns, ["anchor_id", "band", "vec_id", "score"])


def _plan_tile_grid(
    anchors: DataFrame, rows: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Compute the number of ``blocks`` and ``shards`` for each group that has both anchors and rows.

    Each block or shard targets ``VALUES_PER_SIDE`` values, counting a row's non-vector columns as 16 values. A group is
    split further if it would otherwise get less than its proportional share of the tasks.
    """

    def estimate_sizes(df: DataFrame, output_col: str) -> DataFrame:
        return df.select(*group_keys, (col("size") + 16).alias(output_col))

    sizes = (
        union_by_name(
            [estimate_sizes(anchors, "asking"), estimate_sizes(rows, "asked")]
        )
        .groupBy(*group_keys)
        .agg(*sum_columns("asking", "asked"))
    )
    total_size = estimate_sizes(rows, "asked").agg(F.sum("asked")).scalar()
    n_blocks = ceil(col("asking") / VALUES_PER_SIDE)
    n_tasks = col("asked") / total_size * get_parallelism(rows.sparkSession)
    n_shards = ceil(greatest(col("asked") / VALUES_PER_SIDE, n_tasks / n_blocks))
    matched_groups = sizes.dropna(subset=["asking", "asked"])
    return materialize(
        matched_groups.select(
            *group_keys, n_blocks.alias("blocks"), n_shards.alias("shards")
        )
    )


def group_into_tiles(
    anchors: DataFrame, rows: DataFrame, same_label: bool
) -> GroupedData:
    """Group anchors and rows into tiles, so that each eligible anchor-row pair appears in exactly one tile."""
    group_keys = ["label", "size"] if same_label else ["size"]
    anchors, rows = (df.withColumn("size", size("vector")) for df in (anchors, rows))
    grid = _plan_tile_grid(anchors, rows, group_keys)

    def assign_tiles(df: DataFrame, partition_col: str, replica_col: str) -> DataFrame:
        partitioned = lookup(df, grid, group_keys, "inner").withColumn(
            partition_col, pmod(xxhash64("vec_id"), f"{partition_col}s")
        )
        return partitioned.withColumn(
            replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
        )

    tiled = union_by_name(
        [assign_tiles(rows, "shard", "block"), assign_tiles(anchors, "block", "shard")]
    )
    return tiled.drop("blocks", "shards").groupBy(*group_keys, "shard", "block")


def top_k_inner_products(
    anchors: DataFrame, rows: DataFrame, count: int, same_label: bool
) -> DataFrame:
    """Return the top ``count`` rows per ``anchor_id`` and ``band``, with ``vec_id``, ``score`` and 1-based ``rank``.

    Both inputs should be materialized and have a unique ``vec_id``, a ``label`` and an integer ``vector``, all
    non-null. Anchors also have ``bands``, an array of score ranges (``lowest``, ``highest``); ``band`` is the index
    into it. Candidates must have the anchor's dimension, and either the same label or a different one, depending on
    ``same_label``. An anchor never matches itself. Ties go to the lower id.
    """

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, count, same_label)

    tiles = group_into_tiles(anchors, rows, same_label)
    tile_results = tiles.applyInArrow(
        search, "anchor_id bigint, band bigint, vec_id bigint, score bigint"
    )
    return top_n_per_key(
        tile_results, ["anchor_id", "band"], [desc("score"), "vec_id"], count, "rank"
    )

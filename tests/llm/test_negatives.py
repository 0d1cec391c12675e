"""Tests for hard negative mining against a brute-force reference that scores every row for every anchor."""

import math
import operator

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, isnull, lit

from caudal.llm.inner_products import NormBucket, group_into_tiles, bucket_by_norm
from caudal.llm.negatives import MiningConfig, mine_hard_negatives
from tests.llm.support import EDGE_CASE_VECTORS, make_embeddings_df
from tests.support import collect_tuples


def reference_triples(
    rows: list[tuple], anchor_stride: int, config: MiningConfig
) -> list[tuple]:
    valid_rows = [
        row
        for row in rows
        if None not in row and all(x is not None and abs(x) < 1e9 for x in row[1])
    ]
    quantised = {
        vec_id: [math.floor(config.scale * x) for x in np.float32(vector).tolist()]
        for vec_id, vector, _ in valid_rows
    }
    labels = {vec_id: label for vec_id, _, label in valid_rows}
    triples = []
    for anchor in (vec_id for vec_id in quantised if vec_id % anchor_stride == 0):
        candidate_ids = [
            vec_id
            for vec_id in quantised
            if vec_id != anchor and len(quantised[vec_id]) == len(quantised[anchor])
        ]
        scores = {
            vec_id: sum(map(operator.mul, quantised[anchor], quantised[vec_id]))
            for vec_id in candidate_ids
        }
        ranked = sorted(scores.items(), key=lambda row: (-row[1], row[0]))
        negatives = [row for row in ranked if labels[row[0]] != labels[anchor]]
        for positive, positive_score in [
            row for row in ranked if labels[row[0]] == labels[anchor]
        ][: config.positives]:
            in_band = [
                row
                for row in negatives
                if config.lowest_percent * positive_score
                <= 100 * row[1]
                <= 100 * positive_score
            ]
            hard_negatives = in_band[: config.negatives]
            triples += [
                (anchor, positive, rank, vec_id, positive_score, score)
                for rank, (vec_id, score) in enumerate(hard_negatives, start=1)
            ]
    return sorted(triples)


def run_mining(
    spark, rows: list[tuple], anchor_stride: int, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    return collect_tuples(
        mine_hard_negatives(
            make_embeddings_df(spark, rows), col("vec_id") % anchor_stride == 0, config
        )
    )


@pytest.mark.parametrize(
    ("mining", "values_per_side"),
    [(MiningConfig(), 2**22), (MiningConfig(3, 7, 50, scale=2), 4_000)],
)
def test_triples_match_brute_force_with_single_and_multiple_tiles(
    cluster, monkeypatch, mining, values_per_side
):
    """Norms vary widely, a third of the rows share one vector, and a coarse quantisation scale adds many more ties."""
    monkeypatch.setattr("caudal.llm.inner_products.VALUES_PER_SIDE", values_per_side)
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(700, 6)) * rng.lognormal(size=(700, 1))).tolist()
    vectors += (
        vectors[:1] * 350
        + EDGE_CASE_VECTORS * 9
        + rng.normal(size=(12, 3_000)).tolist()
    )
    rows = [
        (i - 500, vector, [0, 0, 1, 2, None][rng.integers(5)])
        for i, vector in enumerate(vectors)
    ]
    expected = reference_triples(rows, 3, mining)
    assert len(expected) > 3_000 and run_mining(cluster, rows, 3, mining) == expected


def test_handles_score_band_boundaries_ties_and_duplicate_ids(spark):
    scores = [
        (0, 1, 0),
        (1, 100, 0),
        (2, -5, 0),
        (3, 101, 1),
        (4, 100, 1),
        (6, 80, 2),
        (5, 80, 1),
        (7, 79, 1),
    ]
    scores += [(8, -5, 1), (4, 100, 1), (4, 90, 1), (None, 99, 1)]
    actual = run_mining(
        spark,
        [(vec_id, [float(score)], label) for vec_id, score, label in scores],
        100,
        MiningConfig(scale=1),
    )
    assert actual == [
        (0, 1, 1, 4, 100, 100),
        (0, 1, 2, 5, 100, 80),
        (0, 1, 3, 6, 100, 80),
    ]


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [
        (vec_id, [2.0**29, float(last_value)], label)
        for vec_id, last_value, label in [(0, 1, 0), (1, 3, 0), (2, 4, 1), (3, 2, 1)]
    ]
    assert run_mining(spark, rows, 100, MiningConfig(scale=1)) == [
        (0, 1, 1, 3, 2**58 + 3, 2**58 + 2)
    ]


def test_pruning_has_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(1)
    vectors = np.floor(
        256 * rng.normal(size=(5_000, 8)) * rng.lognormal(sigma=0.2, size=(5_000, 1))
    )
    anchors = vectors[:50]
    scores = vectors[:50] @ vectors.T
    min_scores = np.sort(scores)[:, -5]
    is_candidate = np.zeros(scores.shape, bool)
    for indices in bucket_by_norm(vectors):
        is_candidate[:, indices] = NormBucket(vectors[indices]).candidates(
            anchors, min_scores
        )
    passes_norm_bound = (
        np.outer(*(np.linalg.norm(matrix, axis=1) for matrix in (anchors, vectors)))
        >= min_scores[:, None]
    )
    assert (
        is_candidate[scores >= min_scores[:, None]].all()
        and is_candidate.sum() < passes_norm_bound.sum() / 4
    )


def test_same_label_tiling_splits_and_replicates_only_the_skewed_label(
    cluster, monkeypatch
):
    """Label 0 has a third of the rows, twenty labels share most of the rest, and label 99 has no anchor."""
    monkeypatch.setattr("caudal.llm.inner_products.VALUES_PER_SIDE", 100 * 18)
    label_expr = "CASE WHEN id < 1000 THEN 0 WHEN id < 2900 THEN 1 + id DIV 5 % 20 ELSE 99 END AS label"
    vectors_df = cluster.range(3_000).selectExpr(
        "id AS vec_id", label_expr, "array(1, 2) AS vector"
    )
    anchors_df = vectors_df.filter("vec_id % 5 = 0 AND label <> 99").withColumn(
        "bands", lit(1)
    )
    tiles_df = group_into_tiles(anchors_df, vectors_df, same_label=True).agg(
        count_if(isnull("bands")).alias("rows")
    )
    tile_sizes = collect_tuples(tiles_df, "label", "rows")
    assert [row for row in tile_sizes if row[0] != 0] == [
        (label, 95) for label in range(1, 21)
    ]
    assert (
        sum(size for label, size in tile_sizes if label == 0) == 2 * 1_000
        and max(size for _, size in tile_sizes) < 150
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="percentage"):
        MiningConfig(lowest_percent=101)

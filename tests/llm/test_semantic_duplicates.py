"""Tests for semantic deduplication, comparing the quantised index with exact all-pairs cosine similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from caudal.llm.quantisation import DistanceTables, Quantiser
from caudal.llm.recall import compute_edge_recall
from caudal.llm.semantic_duplicates import (
    COSINE_THRESHOLD,
    IndexSettings,
    cluster_embeddings,
)
from caudal.llm.vectors import l2_normalize
from tests.llm.support import EDGE_CASE_VECTORS, make_embeddings_df
from tests.support import make_df, collect_tuples


def make_duplicate_embeddings(seed: int, pairs: int, crowd: int) -> list[tuple]:
    """Generate pairs around the threshold, `crowd` near duplicates, and exact duplicates within and across labels."""
    rng = np.random.default_rng(seed)
    base_vectors = l2_normalize(rng.normal(size=(pairs, 64)))
    noise = rng.normal(size=(pairs, 64))
    orthogonal = l2_normalize(
        noise - np.vecdot(noise, base_vectors)[:, None] * base_vectors
    )
    cosines = rng.uniform(0.925, 0.945, (pairs, 1))
    paired_vectors = 7 * (cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal)
    vectors = np.vstack(
        [
            base_vectors,
            paired_vectors,
            base_vectors[0] + rng.normal(size=(crowd, 64)) * 0.03,
            [base_vectors[1]] * 40,
        ]
    )
    labels = [*np.arange(2 * pairs) % pairs % 3, *[0] * crowd, *[1] * 30, *[5] * 10]
    ids = rng.permutation(len(labels)).tolist()
    return list(zip(ids, np.float32(vectors).tolist(), map(int, labels), strict=True))


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*sorted(rows), strict=True))
    adjacency = (
        l2_normalize(vectors) @ l2_normalize(vectors).T >= COSINE_THRESHOLD
    ) & (labels[:, None] == labels)
    component_ids = ids
    while not np.array_equal(
        component_ids,
        min_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1),
    ):
        component_ids = min_ids
    return list(
        zip(
            ids,
            adjacency.sum(axis=1) - 1,
            component_ids,
            ids == component_ids,
            strict=True,
        )
    )


def test_single_inverted_list_split_into_blocks_is_exact(cluster):
    rows = make_duplicate_embeddings(1, pairs=300, crowd=300)
    clusters_df = cluster_embeddings(
        make_embeddings_df(cluster, rows),
        settings=IndexSettings(lists=1, rows_per_block=100),
    )
    assert collect_tuples(clusters_df) == reference_clusters(rows)


@pytest.mark.parametrize(
    "settings",
    [IndexSettings(), IndexSettings(sample_rows=1_000, lists=60, rows_per_block=300)],
)
def test_recall_is_high_near_threshold_with_no_false_or_duplicate_edges(
    cluster, settings
):
    rows = make_duplicate_embeddings(2, pairs=1_200, crowd=1_200)
    actual = np.array(
        collect_tuples(
            cluster_embeddings(make_embeddings_df(cluster, rows), settings=settings)
        )
    )
    expected = np.array(reference_clusters(rows))
    assert (actual[:, 1] <= expected[:, 1]).all() and (
        expected[actual[:, 2], 2] == expected[:, 2]
    ).all()
    for degree_mask in (expected[:, 1] == 1, expected[:, 1] > 1):
        assert actual[degree_mask, 1].sum() >= 0.97 * expected[degree_mask, 1].sum()


def test_edge_recall_counts_true_edges_across_tiles_and_reports_misses(
    cluster, monkeypatch
):
    """The classes are made up for the test: they lack every link of label 2."""
    monkeypatch.setattr("caudal.llm.inner_products.VALUES_PER_SIDE", 50 * 80)
    rows = make_duplicate_embeddings(4, pairs=150, crowd=150)
    labels = {vec_id: label for vec_id, _, label in rows}
    true_degrees = {int(row[0]): int(row[1]) for row in reference_clusters(rows)}
    clusters_df = make_df(
        cluster,
        "vec_id bigint, n_links bigint",
        [row for row in true_degrees.items() if labels[row[0]] != 2],
    )
    edge_case_rows = [
        (3_000 + 3 * i, vector, 0)
        for i, vector in enumerate(EDGE_CASE_VECTORS)
        if vector != [1e30] * 6
    ]
    embeddings_df = make_embeddings_df(
        cluster,
        [
            *rows,
            *rows[:9],
            *edge_case_rows,
            (6_000, [1.0], None),
            (None, [1.0], 9),
            (6_003, [1.0], 9),
        ],
    )
    expected = []
    for label in (0, 1, 2, 5):
        degrees = [
            true_degrees[vec_id]
            for vec_id in true_degrees
            if labels[vec_id] == label and vec_id % 3 == 0
        ]
        expected.append(
            (
                label,
                len(degrees),
                sum(degrees),
                sum(degrees) * (label != 2),
                float(label != 2),
            )
        )
    assert collect_tuples(
        compute_edge_recall(embeddings_df, clusters_df, col("vec_id") % 3 == 0)
    ) == [*expected, (9, 1, 0, 0, None)]


def test_lookup_table_distances_are_within_quantisation_error():
    vectors = l2_normalize(np.random.default_rng(3).normal(size=(2_000, 30)))
    quantiser = Quantiser.fit(vectors[:1_000], 4, COSINE_THRESHOLD, 0.99)
    list_ids, codes, norms, errors = quantiser.encode(vectors)
    in_list = list_ids[:, 0] == 2
    squared_distances = DistanceTables(quantiser, vectors[:99]).squared(
        np.arange(99), 2, codes[in_list], norms[in_list]
    )
    exact_distances = np.linalg.norm(vectors[:99, None] - vectors[in_list], axis=2)
    assert codes.shape == (2_000, 8) and errors.mean() < 0.4
    assert (
        np.abs(np.sqrt(squared_distances) - exact_distances) <= errors[in_list] + 1e-3
    ).all()


def test_handles_edge_case_vectors_ties_and_duplicate_ids(spark):
    edge_case_vectors = [
        vector for vector in EDGE_CASE_VECTORS * 2 if vector != [1e30] * 6
    ]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(edge_case_vectors)] + [
        (vec_id, [1.0], None) for vec_id in (20, 21)
    ]
    rows += [
        (1, [1.0, 0.0], 1),
        (2, [3.0, 4.0], 1),
        (3, [-3.0, 4.1], 1),
        (3, [-3.0, 4.1], 1),
        (3, [1.0, 0.0], 0),
    ]
    rows += [
        (None, [1.0, 0.0], 1),
        (4, [1.0, 0.0, 0.0], 1),
        (5, [1e30] * 5_000, 1),
        (6, [1e-30] * 5_000, 1),
    ]
    actual = collect_tuples(
        cluster_embeddings(make_embeddings_df(spark, rows), threshold=0.6)
    )
    assert [row for row in actual if row[1]] == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (5, 1, 5, True),
        (6, 1, 5, False),
    ]
    singleton_ids = [3, 4, 20, 21, *range(100, 100 + len(edge_case_vectors))]
    assert [row for row in actual if not row[1]] == [
        (vec_id, 0, vec_id, True) for vec_id in singleton_ids
    ]


def test_invalid_vectors_are_singletons_and_invalid_threshold_is_rejected(spark):
    embeddings_df = make_embeddings_df(spark, [(1, None, 1), (2, [0.0], 1)])
    assert collect_tuples(cluster_embeddings(embeddings_df)) == [
        (1, 0, 1, True),
        (2, 0, 2, True),
    ]
    with pytest.raises(ValueError, match="threshold"):
        cluster_embeddings(embeddings_df, threshold=0)

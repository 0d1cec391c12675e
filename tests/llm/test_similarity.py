"""Tests for the prefix-filter similarity join against brute-force all-pairs Jaccard similarity."""

import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from caudal.llm import similarity
from caudal.llm.batches import ShuffleRouter
from caudal.llm.similarity import drop_near_duplicates, cluster_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    documents,
    lowered_words,
    random_text,
)
from tests.support import collect_tuples


def reference_clusters(texts: list, shingle_size: int, threshold: str) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in map(lowered_words, texts)
    ]
    component_ids, degrees, min_jaccard = (
        list(range(len(shingle_sets))),
        [0] * len(shingle_sets),
        Fraction(threshold),
    )
    for left, right in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if (
            overlap
            and Fraction(
                overlap, len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
            )
            >= min_jaccard
        ):
            degrees[left] += 1
            degrees[right] += 1
            min_id, max_id = sorted((component_ids[left], component_ids[right]))
            if min_id != max_id:
                component_ids = [
                    min_id if component_id == max_id else component_id
                    for component_id in component_ids
                ]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            component_ids,
            degrees,
            strict=True,
        )
    )


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = rng.choices(
            VOCABULARY[:9], k=rng.randrange(2)
        )
    return " ".join(words)


def make_corpus() -> list:
    rng = random.Random(9)
    footer = random_text(1, 12)
    chain_words = random_text(2, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "É",
        "é",
        *[random_text(3, 30)] * 40,
    ]
    texts += [
        apply_random_edits(random_text(4, 70), rng, rng.randrange(4))
        for _ in range(900)
    ]
    texts += [
        apply_random_edits(random_text(seed, 20 + seed), rng, n_edits)
        for seed in range(10, 70)
        for n_edits in range(3)
    ]
    texts += [f"{random_text(seed, seed % 7)} {footer}" for seed in range(100, 160)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(80)]
    texts += [
        random_text(5, 30_000),
        apply_random_edits(random_text(5, 30_000), rng, 50),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (5, "0.8"), (1, "0.5")])
def test_clusters_and_edge_counts_match_brute_force(cluster, width, threshold):
    """Covers exact duplicates, a cluster spanning several blocks, a shared footer, a transitive chain and very long texts."""
    texts = make_corpus()
    actual = collect_tuples(
        cluster_near_duplicates(documents(cluster, texts), width, float(threshold))
    )
    assert actual == reference_clusters(texts, width, threshold)


def test_clusters_are_exact_without_edge_counting(cluster, monkeypatch):
    """Small blocks give most near-duplicate groups a base, and a small fan-out routes shingles through intermediate hubs."""
    monkeypatch.setattr("caudal.llm.similarity.MEMBERS_PER_BLOCK", 24)
    monkeypatch.setattr("caudal.llm.batches.ENTRIES_PER_DESTINATION", 10_000)
    monkeypatch.setattr("caudal.llm.batches.MOST_FAN_OUT", 4)
    texts = make_corpus()
    actual = collect_tuples(
        cluster_near_duplicates(documents(cluster, texts), 3, 0.7, count_links=False)
    )
    assert actual == [row[:3] for row in reference_clusters(texts, 3, "0.7")]


def test_clusters_near_duplicates_of_one_text_without_pairwise_comparison(spark):
    words = random_text(1, 200).split()
    texts = [
        " ".join([*words[: i % 200], f"own{i}", *words[i % 200 :]])
        for i in range(4_000)
    ]
    with mock.patch.object(similarity, "_tiles", wraps=similarity._tiles) as tiles_spy:
        assert collect_tuples(
            drop_near_duplicates(documents(spark, texts)), "doc_id"
        ) == [(0,)]
    tiles_df = similarity._tiles(*tiles_spy.call_args.args)
    assert (
        tiles_df.count() < 2 * len(texts)
        and tiles_df.filter("difference IS NULL").count() < len(texts) / 2
    )


def test_threshold_is_inclusive_and_one_document_is_kept_per_cluster(spark):
    rows = [
        {"doc_id": -(2**63), "text": random_text(1, 20)},
        {"doc_id": 2**63 - 1, "text": random_text(1, 24)},
        {"doc_id": 3, "text": random_text(2, 19)},
        {"doc_id": 4, "text": random_text(2, 24)},
        *[{"doc_id": 5, "text": text} for text in ("a", "z", "z", None)],
        *[
            {"doc_id": doc_id, "text": text}
            for doc_id, text in [(6, ""), (7, ""), (None, "z"), (None, "z")]
        ],
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = collect_tuples(deduped_df, "doc_id", "text")
    assert [doc_id for doc_id, _ in actual] == [None, None, -(2**63), 3, 4, 5, 6, 7]
    assert dict(actual)[5] == "z"


@pytest.mark.parametrize(("width", "threshold"), [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_width_or_threshold(spark, width, threshold):
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(documents(spark, []), width, threshold)


def test_shuffle_batches_stay_large_with_1000x_more_destinations():
    keys = np.random.default_rng(1).integers(2**62, size=1_000_000)
    batch_counts = [
        len(ShuffleRouter(n_destinations).parcels(keys % n_destinations, key=keys))
        for n_destinations in (10_000, 10_000_000)
    ]
    assert batch_counts[1] < batch_counts[0] <= len(keys) / 100

"""Tests for the Bloom filter's error bounds and for language model scores against an exact reference model."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from caudal.llm import bloom
from caudal.llm.language_model import fit_language_model, score_documents
from tests.llm.support import EDGE_CASE_TEXTS, VOCABULARY, documents, lowered_words
from tests.support import collect_dicts, collect_tuples

ORDER, TRUST = 3, 0.6


def make_patterned_text(seed: int, num_words: int) -> str:
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng = random.Random(seed)
    word_index = seed
    words = []
    for _ in range(num_words):
        word_index = (7 * word_index + rng.randrange(3)) % 200
        words.append(VOCABULARY[word_index])
    return " ".join(words)


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(make_patterned_text(seed, 100) for seed in range(300)),
]
SCORING_TEXTS = [
    make_patterned_text(900, 300),
    " ".join(sorted(make_patterned_text(900, 300).split())),
    make_patterned_text(901, 50_000),
    "x y",
    *EDGE_CASE_TEXTS,
]


def ngrams(text: str | None) -> list[tuple]:
    tokens = [*["< start"] * (ORDER - 1), *lowered_words(text), "end >"]
    return [tuple(tokens[i : i + ORDER]) for i in range(len(tokens) - ORDER + 1)]


def quantise_count(count: int) -> float:
    level = count.bit_length()
    return math.sqrt(2 ** (level - 1) * (2**level - 1)) if count > 0 else 0.0


def reference_scores(
    text: str | None, counts: Counter
) -> tuple[int, int, float, float]:
    """Score text with a dict-based model that quantises counts like the Bloom filter but has no false positives."""
    successor_counts = Counter(ngram[:-1] for ngram in counts)
    smoothed_total = sum(
        count for ngram, count in counts.items() if len(ngram) == 1
    ) + 0.5 * (successor_counts[()] + 1)
    base_score = 0.0
    score = 0.0
    prev_suffix_counts = [len(TRAINING_TEXTS)] * ORDER
    for ngram in ngrams(text):
        suffix_counts = [quantise_count(counts[ngram[-1:]])]
        prob = (suffix_counts[0] + 0.5) / smoothed_total
        for length in range(2, ORDER + 1):
            context_count = prev_suffix_counts[length - 2]
            num_successors = min(
                quantise_count(successor_counts[ngram[-length:-1]]), context_count
            )
            suffix_counts.append(
                min(
                    quantise_count(counts[ngram[-length:]]),
                    suffix_counts[-1],
                    context_count - num_successors + 1,
                )
            )
            if num_successors:
                prob = (
                    TRUST
                    * (max(suffix_counts[-1] - 0.75, 0) + 0.75 * num_successors * prob)
                    / context_count
                    + (1 - TRUST) * prob
                )
        base_score += math.log10((counts[ngram[-1:]] + 0.5) / smoothed_total)
        score = score + math.log10(prob)
        prev_suffix_counts = suffix_counts
    return (
        len(ngrams(text)),
        sum(counts[ngram[-1:]] > 0 for ngram in ngrams(text)),
        base_score,
        score,
    )


@pytest.fixture(scope="module")
def model(cluster):
    return fit_language_model(documents(cluster, TRAINING_TEXTS), ORDER)


@pytest.fixture(scope="module")
def scores(cluster, model) -> list[tuple]:
    return collect_tuples(
        score_documents(documents(cluster, SCORING_TEXTS), model, TRUST)
    )


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(2)
    keys = rng.integers(-(2**63), 2**63, 40_000)
    counts = np.append(rng.zipf(1.7, 20_000), np.zeros(20_000, int))
    shards = {
        n: bloom.build_shard(keys[keys % 3 == n], counts[keys % 3 == n]).tobytes()
        for n in range(3)
    }
    merged_filter = bloom.merge_shards(
        shards.items(), 3, sum(map(len, shards.values()))
    )
    estimates = bloom.estimate_counts(
        bloom.probe_levels(
            merged_filter, bloom.get_shard_ids(keys, 3), bloom.get_key_tags(keys)
        )
    )
    true_levels = np.frexp(counts)[1]
    estimated_levels = np.frexp(estimates)[1]
    assert (estimated_levels >= true_levels).all() and (
        estimated_levels > true_levels
    ).mean() < 0.02


def test_base_scores_are_exact_and_model_scores_are_within_tolerance(scores):
    counts = Counter(
        ngram[-length:]
        for text in TRAINING_TEXTS
        for ngram in ngrams(text)
        for length in range(1, ORDER + 1)
    )
    for (_, *actual), text in zip(scores, SCORING_TEXTS, strict=True):
        n_tokens, n_known, base_score, score = reference_scores(text, counts)
        assert actual[:3] == [n_tokens, n_known, pytest.approx(base_score, rel=1e-9)]
        assert actual[3] == pytest.approx(score, abs=0.4 + 0.02 * n_tokens)


def test_held_out_text_scores_above_baseline_and_reordered_text_below(scores):
    (*_, base_score, held_out_score), (*_, reordered_base_score, reordered_score) = (
        scores[:2]
    )
    assert (
        base_score == pytest.approx(reordered_base_score)
        and reordered_score < base_score < held_out_score * 2 < 0
    )


def test_scores_are_unchanged_with_many_slices_blocks_and_rare_words(
    cluster, scores, monkeypatch
):
    monkeypatch.setattr("caudal.llm.language_model.COMMON_WORDS", 20)
    monkeypatch.setattr("caudal.llm.language_model.SHARDS_PER_SLICE", 2)
    monkeypatch.setattr("caudal.llm.batches.BLOCK_BYTES", 3_000)
    monkeypatch.setattr("caudal.llm.batches.MOST_FAN_OUT", 2)
    rows = [*SCORING_TEXTS, *[{"doc_id": None, "text": SCORING_TEXTS[0]}] * 2]
    model = fit_language_model(documents(cluster, TRAINING_TEXTS), ORDER)
    actual = collect_tuples(score_documents(documents(cluster, rows), model, TRUST))
    assert [row[0] for row in actual] == [None, None, *range(len(SCORING_TEXTS))]
    assert [row[1:] for row in actual] == [
        pytest.approx(row[1:], rel=1e-12) for row in [*scores[:1] * 2, *scores]
    ]


def test_ngrams_seen_once_score_higher_than_unseen_ngrams(spark):
    model = fit_language_model(documents(spark, ["a b c"]))
    seen, unseen = collect_dicts(
        score_documents(documents(spark, ["a b c", "c b a"]), model, trust=1.0).orderBy(
            "doc_id"
        )
    )
    unigram_prob = 1.5 / 6.5
    assert seen["score"] == pytest.approx(4 * math.log10(0.25 + 0.75 * unigram_prob))
    assert unseen["score"] == pytest.approx(4 * math.log10(0.75 * unigram_prob))


def test_empty_training_corpus_gives_no_known_tokens_and_zero_scores(spark):
    [row] = collect_dicts(
        score_documents(
            documents(spark, ["a b"]), fit_language_model(documents(spark, []))
        )
    )
    assert row == {
        "doc_id": 0,
        "n_tokens": 3,
        "n_known": 0,
        "base_score": 0,
        "score": 0,
    }

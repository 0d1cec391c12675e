"""Spelling groups against comparing all pairs of words. The words and their errors are made up for the test."""

import random
import re
from collections import Counter
from itertools import product
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import col, lit

from caudal.llm.spelling import (
    SpellingRules,
    find_candidate_pairs,
    cluster_spelling_variants,
    extract_words,
    is_one_edit_apart,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import make_df, collect_tuples

LONG_WORD = "ab" * 20_000


def is_within_one_edit(word: str, other: str) -> bool:
    if word == other or abs(len(word) - len(other)) > 1:
        return False
    mismatch_index = next(
        (
            i
            for i, pair in enumerate(zip(word, other, strict=False))
            if pair[0] != pair[1]
        ),
        None,
    )
    return (
        mismatch_index is None
        or word[mismatch_index + (len(word) >= len(other)) :]
        == other[mismatch_index + (len(other) >= len(word)) :]
    )


def reference_letter_runs(text: str | None) -> list[str]:
    return re.findall(
        "[a-z\xc0-\xff]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def reference_spelling_groups(words: list[str], rules: SpellingRules) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= rules.min_length and n >= rules.min_count
    }
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        for word in counts
    }
    corrections = {
        word: candidate
        for word, candidate in top_neighbour.items()
        if candidate and counts[candidate] >= rules.dominance * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def run_spelling_grouping(spark, texts: list, rules: SpellingRules) -> list[tuple]:
    return collect_tuples(
        cluster_spelling_variants(
            extract_words(documents(spark, texts)).withColumn("n", lit("extra")), rules
        )
    )


@pytest.mark.parametrize(
    ("symbols", "sieve_cells"), [(1, 2**22), (3, 1), (8, 2**22), (None, 2**22)]
)
def test_groups_match_brute_force_for_any_alphabet_size_and_saturated_prefilter(
    cluster, monkeypatch, symbols, sieve_cells
):
    monkeypatch.setattr("caudal.llm.spelling.MOST_SIEVE_CELLS", sieve_cells)
    rng = random.Random(5)
    rules = SpellingRules(min_length=1, dominance=2, symbols=symbols)
    words = [
        "".join(rng.choices("aaabbAcdefghijÉé×ÿ", k=rng.randrange(1, 6)))
        for _ in range(900)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{word}, " * rng.choice([1, 2, 2, 4, 9, 30, 100]) for word in words),
    ]
    texts += [
        f"{LONG_WORD} " * 9,
        *[
            f"{LONG_WORD}c {LONG_WORD[1:]} {LONG_WORD[:999]}é{LONG_WORD[1_000:]} {LONG_WORD[2:]} {'x' * 64} {'x' * 65}"
        ]
        * 2,
    ]
    assert run_spelling_grouping(cluster, texts, rules) == reference_spelling_groups(
        [word for text in texts for word in reference_letter_runs(text)], rules
    )


def test_dense_vocabulary_uses_larger_alphabet_without_losing_matches(spark):
    def collect_candidates(word_length: int, alphabet_size: int | None) -> list[tuple]:
        rng = random.Random(3)
        words = {
            ("".join(rng.choices(ascii_lowercase, k=word_length)), 2)
            for _ in range(15_000)
        }
        return collect_tuples(
            find_candidate_pairs(
                make_df(spark, "word string, n bigint", list(words)), alphabet_size
            ),
            "word",
            "other",
        )

    fixed_pairs = collect_candidates(5, 8)
    adaptive_pairs = collect_candidates(5, None)
    assert len(adaptive_pairs) < len(fixed_pairs) / 5
    assert [pair for pair in adaptive_pairs if is_within_one_edit(*pair)] == [
        pair for pair in fixed_pairs if is_within_one_edit(*pair)
    ]
    assert collect_candidates(8, None) == collect_candidates(8, 8)


def test_resolves_canonical_forms_with_ties_and_chains(spark):
    word_counts = {
        "receive": 2_000,
        "deceive": 2_000,
        "reeceive": 200,
        "reeceives": 20,
        "reeceivés": 2,
        "reeceivez": 21,
    }
    texts = [
        f"{word.title()}-{word}9" * (n // 2) + word * (n % 2)
        for word, n in word_counts.items()
    ]
    texts.append("eceive eceive perceive")
    assert run_spelling_grouping(spark, texts, SpellingRules()) == [
        ("deceive", None, "deceive", 2_000, 1, None),
        ("receive", None, "receive", 2_000, 2, None),
        ("reeceive", "receive", "receive", 200, 3, 2_000),
        ("reeceives", "reeceive", "receive", 20, 3, 200),
        ("reeceivez", None, "reeceivez", 21, 2, None),
        ("reeceivés", "reeceives", "receive", 2, 1, 20),
    ]


def test_edit_distance_check_matches_reference_for_short_and_long_words(spark):
    variants = ["", "a", "é", "aa", "aé", "éa", "😀a", "aéa", "aaé"]
    cases = product(("", "é" * 70), variants, variants, ("", "z"))
    pairs = [
        (prefix + left + suffix, prefix + right + suffix)
        for prefix, left, right, suffix in cases
    ]
    result_df = make_df(spark, "a string, b string", pairs).withColumn(
        "near", is_one_edit_apart(col("a"), col("b"))
    )
    assert collect_tuples(result_df) == sorted(
        (*pair, is_within_one_edit(*pair)) for pair in pairs
    )


def test_excludes_null_and_empty_words(spark):
    words_df = make_df(spark, "word string", [(None,), ("",), ("😀",)] * 2)
    assert collect_tuples(
        cluster_spelling_variants(words_df, SpellingRules(min_length=1))
    ) == [("😀", None, "😀", 2, 0, None)]


def test_rejects_dominance_that_allows_cycles():
    with pytest.raises(ValueError, match="twice"):
        SpellingRules(dominance=1)

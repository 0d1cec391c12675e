"""Tests for quality filtering: text statistics against brute force, and thresholds derived from peer groups."""

import random
from collections import Counter
from statistics import median_low

import numpy as np
import pytest
from pyspark.sql.functions import lit

from caudal.llm import sketches
from caudal.llm.quality import (
    SIGNALS,
    filter_quality,
    evaluate_quality,
    sketch_signals,
    compute_text_statistics,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, split_words
from tests.support import get_executed_plan, make_df, collect_dicts, collect_tuples

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_text_with_symbols(seed: int) -> str:
    return random_text(seed, 100).replace(" ", "# ", 40)


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "x\n \nx\n \nx \n<#>",
        random_text(1, 60_000) + " " + random_text(1, 50),
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "$ "], k=rng.randrange(80)))
        for _ in range(100)
    ]
    actual = collect_tuples(
        compute_text_statistics(documents(spark, texts)), "doc_id", *STATISTIC_COLUMNS
    )
    assert actual == [
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)
    ]


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = np.random.default_rng(1).lognormal(0, 3, 5_000)
    df = make_df(
        spark,
        "part int, value double",
        [(i % 7, value) for i, value in enumerate([*values.tolist(), None])],
    )
    merged_df = sketches.merge(
        sketches.build_sketches(df, ["part"], "value").withColumn("all", lit(1)),
        ["all"],
    )
    [actual] = collect_dicts(
        sketches.estimate_quantiles(merged_df, ["all"], {"low": 0.01, "high": 0.75})
    )
    assert actual["count"] == len(values)
    exact_quantiles = np.quantile(values, [0.01, 0.75], method="inverted_cdf").tolist()
    assert [actual["low"], actual["high"]] == pytest.approx(
        exact_quantiles, rel=sketches.RELATIVE_ERROR
    )


def test_approx_top_k_returns_at_most_k_rows(spark):
    df = make_df(spark, "value int", [(value,) for value in (1, 5, 5, 9)])
    assert [
        collect_tuples(sketches.approx_top_k(df, "value", k)) for k in (0, 2, 3)
    ] == [[], [(9,)], [(5,), (5,), (9,)]]


CASES = {
    "symbols among prose": (
        {"text": make_text_with_symbols(100), "lang": "en", "source": "news"},
        False,
    ),
    "symbols among their like": (
        {"text": make_text_with_symbols(101), "lang": "en", "source": None},
        True,
    ),
    "small source, judged by its language": (
        {"text": make_text_with_symbols(102), "lang": "en", "source": "tiny"},
        False,
    ),
    "small language, judged by all": (
        {"text": make_text_with_symbols(103), "lang": None, "source": "news"},
        False,
    ),
    "prose in a small language": (
        {"text": random_text(109, 100), "lang": None, "source": "news"},
        True,
    ),
    "shouting": (
        {"text": random_text(104, 100).upper(), "lang": "en", "source": "news"},
        False,
    ),
    "nine words": (
        {"text": random_text(105, 9), "lang": "en", "source": "news"},
        False,
    ),
    "ten words": ({"text": random_text(106, 10), "lang": "en", "source": "news"}, True),
    "a fifth repeated": (
        {
            "text": f"{random_text(107, 45)} {random_text(107, 5)}",
            "lang": "en",
            "source": "news",
        },
        True,
    ),
    "over a fifth repeated": (
        {
            "text": f"{random_text(108, 44)} {random_text(108, 5)}",
            "lang": "en",
            "source": "news",
        },
        False,
    ),
    "no text": ({"text": None, "lang": "en", "source": "news"}, False),
}
PEER_DOCUMENTS = [
    {"text": random_text(seed, 100), "lang": "en", "source": "news"}
    for seed in range(200, 330)
]
PEER_DOCUMENTS += [
    {"text": make_text_with_symbols(seed), "lang": "en", "source": None}
    for seed in range(30)
]


@pytest.fixture(scope="module")
def verdicts(cluster) -> dict[int, bool]:
    docs_df = documents(cluster, [row for row, _ in CASES.values()] + PEER_DOCUMENTS)
    return dict(collect_tuples(evaluate_quality(docs_df), "doc_id", "kept"))


@pytest.mark.parametrize("case", CASES)
def test_document_is_evaluated_against_its_peer_group(verdicts, case):
    assert verdicts[list(CASES).index(case)] is CASES[case][1]


def test_keeps_all_documents_from_clean_sources(verdicts):
    assert [verdicts[len(CASES) + i] for i in range(len(PEER_DOCUMENTS))] == [
        True
    ] * len(PEER_DOCUMENTS)


def test_filter_uses_precomputed_sketches_and_evaluates_duplicate_ids_separately(spark):
    valid_doc = PEER_DOCUMENTS[0]
    invalid_doc = CASES["shouting"][0]
    rows = [
        {**row, "doc_id": doc_id}
        for doc_id in (7, None)
        for row in (valid_doc, valid_doc, invalid_doc)
    ]
    docs_df = documents(spark, rows)
    filtered_df = filter_quality(
        docs_df,
        earlier=sketch_signals(
            compute_text_statistics(documents(spark, PEER_DOCUMENTS))
        ),
    )
    assert filtered_df.columns == docs_df.columns
    assert "SortMergeJoin" not in get_executed_plan(
        filtered_df
    ) and "regexp" not in get_executed_plan(filtered_df)
    assert collect_tuples(filtered_df, "doc_id", "text", "KEPT") == [
        (doc_id, valid_doc["text"], "extra") for doc_id in (None, None, 7, 7)
    ]


def test_filter_decisions_match_iqr_fences_from_exact_quartiles(spark):
    """A sketch-based decision may differ only for a value within the sketch's error of an outlier fence."""
    rng = random.Random(2)
    group_keys = (
        [("en", "news")] * 60
        + [("en", "forum")] * 40
        + [("en", "tiny")] * 8
        + [("fr", None)] * 12
    )
    rows = [
        {
            "lang": lang,
            "source": source,
            "text": random_text(i, rng.randrange(8, 200)).replace(" ", "# ", n_symbols),
        }
        for i, (lang, source) in enumerate(group_keys)
        for n_symbols in [rng.randrange(40) if source == "forum" or i % 6 == 0 else 0]
    ]
    evaluated_rows = collect_dicts(evaluate_quality(documents(spark, rows)))
    eligible_rows = [row for row in evaluated_rows if row["n_words"] >= 10]

    def is_within_fences(row: dict, margin_factor: float) -> bool:
        language_peers = [peer for peer in eligible_rows if peer["lang"] == row["lang"]]
        source_peers = [
            peer for peer in language_peers if peer["source"] == row["source"]
        ]
        peers = next(
            (group for group in (source_peers, language_peers) if len(group) >= 30),
            eligible_rows,
        )
        length_factor = (
            max(median_low(peer["n_words"] for peer in peers) / row["n_words"], 1)
            ** 0.5
        )
        for signal in SIGNALS:
            ratio, *peer_ratios = (
                doc[signal.part] / doc[signal.whole] for doc in [row, *peers]
            )
            q1, q3 = np.quantile(peer_ratios, [0.25, 0.75], method="inverted_cdf")
            margin = (
                margin_factor * 6 * length_factor * max(q3 - q1, signal.least_spread)
            )
            if ratio > q3 + margin or (signal.two_sided and ratio < q1 - margin):
                return False
        return True

    assert all(
        is_within_fences(row, 0.97) <= row["kept"] <= is_within_fences(row, 1.03)
        for row in eligible_rows
    )
    assert 5 < sum(not row["kept"] for row in eligible_rows) < 30

"""End-to-end tests for the corpus pipeline, checking that each stage's output carries through to the next."""

from collections import Counter

import pytest

from caudal.session import map_concurrently
from caudal.sources.storage import materialize
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import collect_dicts, collect_tuples

FOOTER = "Subscribe to our letter"
CLEAN_TEXTS = [random_text(seed, 120) for seed in range(90)]


@pytest.fixture(scope="module")
def outputs(spark) -> dict[str, list[dict]]:
    low_quality_texts = [
        random_text(100, 120).replace(" ", "### "),
        "spam " * 100,
        None,
    ]
    duplicate_texts = [CLEAN_TEXTS[0], f"{CLEAN_TEXTS[1]} and more"]
    texts = [
        *(f"{text}\n{FOOTER}" for text in CLEAN_TEXTS),
        *duplicate_texts,
        *low_quality_texts,
    ]
    docs_df = documents(
        spark,
        [
            {"text": text, "source": ("a", "b", None)[i % 3]}
            for i, text in enumerate(texts)
        ],
    )
    results = {}
    for name, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
        results[name] = collect_dicts(docs_df)
    return results


def test_all_stages_except_the_last_return_document_columns(outputs):
    assert [list(rows[0]) for rows in outputs.values()][:-1] == [DOCUMENT_COLUMNS] * 4


def test_removes_low_quality_documents_then_boilerplate_then_duplicates(outputs):
    assert sorted(row["doc_id"] for row in outputs["quality_rules"]) == list(range(92))
    assert all(
        FOOTER not in row["text"] and row["n_chars"] == len(row["text"])
        for row in outputs["line_dedup"]
    )
    assert len(outputs["line_dedup"]) == 92
    assert sorted(
        (row["doc_id"], row["text"]) for row in outputs["near_dedup"]
    ) == list(enumerate(CLEAN_TEXTS))


def test_mix_matches_source_weights_and_all_tokens_are_packed(outputs, encode):
    assert Counter(row["source"] for row in outputs["source_mixing"]) == {
        "a": 15,
        "b": 30,
        None: 45,
    }
    total_tokens = sum(len(encode(row["text"])) + 1 for row in outputs["source_mixing"])
    assert sum(sequence["n_tokens"] for sequence in outputs["packing"]) == total_tokens


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *[
                {"doc_id": doc_id, "text": random_text(1, 20_000)}
                for doc_id in (50, 50, None)
            ],
        ],
    )
    filtered, line_deduped, near_deduped, mixed, packed = map_concurrently(
        spark, lambda stage: collect_dicts(stage[1](spark, docs_df, "")), STAGES
    )
    assert Counter(row["doc_id"] for row in filtered) == {50: 2, None: 1}
    assert [len(rows) for rows in (line_deduped, near_deduped, mixed)] == [7, 9, 10]
    assert (
        sum(piece["start"] == 0 for sequence in packed for piece in sequence["pieces"])
        == 10
    )


def test_dedup_keeps_one_intact_copy_of_reposted_article_and_drops_stubs(spark):
    article = "\n".join(random_text(seed, 60) for seed in range(500, 505))
    reposts = [f"{article}\nposted by {name}" for name in ("ana", "bo", "cy")]
    docs_df = documents(
        spark, [f"{text}\n{FOOTER}" for text in [*reposts, "just a stub", *CLEAN_TEXTS]]
    )
    for _, stage in STAGES[1:3]:
        docs_df = materialize(stage(spark, docs_df, ""))
    assert [text for _, text in collect_tuples(docs_df, "doc_id", "text")] == [
        reposts[0],
        *CLEAN_TEXTS,
    ]

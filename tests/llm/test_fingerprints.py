"""Tests for Merkle tree fingerprints: root hashes check equality and subtree hashes locate edits."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, inline

from caudal.llm.fingerprints import (
    compare_versions,
    diff_paragraphs,
    fingerprint_documents,
    first_diff_index,
    paragraph_similarity,
    diff_fingerprints,
    build_merkle_tree,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import make_df, collect_dicts, collect_tuples

PARAGRAPHS = [random_text(seed, 12) for seed in range(60)]


def plain_root(text: str | None) -> str:
    def hash_node(*parts: str) -> str:
        return sha256(":".join(parts).encode()).hexdigest()

    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sections[-1].append(hash_node("paragraph", paragraph))
        if not paragraph or sections[-1][-1][0] in "0123":
            sections.append([])
    return hash_node(
        "document", *(hash_node("section", *leaves) for leaves in sections if leaves)
    )


def test_root_hashes_match_reference_and_differ_for_distinct_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\n",
        "a\nb",
        "b\na",
        "a\nb\n",
        "\n".join(map(str, range(30_000))),
    ]
    roots = [
        root
        for _, root in collect_tuples(
            fingerprint_documents(documents(spark, texts)), "doc_id", "fingerprint"
        )
    ]
    assert roots == [plain_root(text) for text in texts]
    assert len(set(roots)) == len({text or "" for text in texts})


def test_inserting_paragraph_preserves_other_section_hashes(spark):
    texts = [
        "\n".join(PARAGRAPHS),
        "\n".join([*PARAGRAPHS[:5], "new", *PARAGRAPHS[5:]]),
    ]
    before, after = (
        {section["hash"] for section in row["tree"]["sections"]}
        for row in collect_dicts(
            fingerprint_documents(documents(spark, texts)).orderBy("doc_id")
        )
    )
    assert len(before) > 5 and len(before - after) <= 1


def test_paragraph_similarity_and_first_diff_index(spark):
    cases = [
        ("aaa\nb", "aaa\nb", 1.0, None),
        (None, "", 1.0, None),
        ("aaa\nb", "aaa\nc", 0.5, 1),
        ("aaa", "aaa\nbbb", 0.5, 1),
        ("a", "b", 0.0, 0),
    ]
    trees = build_merkle_tree("one"), build_merkle_tree("other")
    pairs_df = make_df(
        spark,
        "number int, one string, other string",
        [(n, *case[:2]) for n, case in enumerate(cases)],
    )
    actual = collect_tuples(
        pairs_df.select(
            "number",
            paragraph_similarity(*trees).alias("likeness"),
            first_diff_index(*trees).alias("first"),
        )
    )
    assert [row[1:] for row in actual] == [case[2:] for case in cases]


@pytest.mark.parametrize("edited_id", [1, None])
def test_diff_fingerprints_locates_edits_using_only_trees(spark, edited_id):
    edited = [*PARAGRAPHS[:20], "rewritten", *PARAGRAPHS[21:]]
    unchanged_doc = {"doc_id": 0, "text": "\n".join(PARAGRAPHS)}
    before = [
        unchanged_doc,
        {**unchanged_doc, "doc_id": edited_id},
        {"doc_id": 2, "text": "gone"},
    ]
    after = [unchanged_doc, *[{"doc_id": edited_id, "text": "\n".join(edited)}] * 2]
    before, after = (
        fingerprint_documents(documents(spark, rows)) for rows in (before, after)
    )
    edits = collect_dicts(diff_fingerprints(before, after).orderBy("chars"))
    actual = [(edit["doc_id"], edit["change"], edit["chars"]) for edit in edits]
    assert actual == [
        (2, "removed", 4),
        (edited_id, "added", 9),
        (edited_id, "removed", len(PARAGRAPHS[20])),
    ]
    sections = collect_dicts(after.filter(col("doc_id").eqNullSafe(edited_id)))[0][
        "tree"
    ]["sections"]
    assert (
        sum(len(section["paragraphs"]) for section in sections[: edits[1]["section"]])
        + edits[1]["paragraph"]
        == 20
    )


def test_diff_paragraphs_matches_diff_fingerprints(spark):
    edited = [
        *PARAGRAPHS[:3],
        "new",
        *PARAGRAPHS[3:20],
        "rewritten",
        *PARAGRAPHS[21:50],
        *PARAGRAPHS[51:],
        "new",
    ]
    cases = [
        ("\n".join(PARAGRAPHS), "\n".join(edited)),
        (None, ""),
        ("a\n\nb\n", "b\n\na\n"),
        ("a", "b"),
    ]
    pairs_df = make_df(
        spark,
        "doc_id int, one string, other string",
        [(n, *case) for n, case in enumerate(cases)],
    )
    edits_df = pairs_df.select(
        "doc_id",
        diff_paragraphs(build_merkle_tree("one"), build_merkle_tree("other")).alias(
            "edits"
        ),
    )
    assert [len(row["edits"]) for row in collect_dicts(edits_df.orderBy("doc_id"))] == [
        5,
        0,
        0,
        2,
    ]
    before_df, after_df = (
        fingerprint_documents(documents(spark, list(texts)))
        for texts in zip(*cases, strict=True)
    )
    assert collect_tuples(edits_df.select("doc_id", inline("edits"))) == collect_tuples(
        diff_fingerprints(before_df, after_df)
    )


def test_compare_versions_matches_set_based_reference(spark):
    def reference_similarity(*texts: str | None) -> float:
        left, right = (set((text or "").split("\n")) for text in texts)
        return sum(len(line) + 1 for line in left & right) / sum(
            len(line) + 1 for line in left | right
        )

    rng = random.Random(1)
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} edited",
        *("\n".join(rng.choices(PARAGRAPHS[:9], k=6)) for _ in range(40)),
    ]
    pairs = [*zip(texts, texts[1:], strict=False), (None, ""), (None, "")]
    docs_df = documents(
        spark,
        [
            {"doc_id": None, "n_chars": n, "text": a, "source": b}
            for n, (a, b) in enumerate(pairs)
        ],
    )
    compared_df = compare_versions(docs_df, "source")
    actual = collect_tuples(
        compared_df,
        "n_chars",
        "fingerprint",
        "source_fingerprint",
        "near_source",
        "trees",
    )
    assert [row[1:] for row in actual] == [
        (*map(plain_root, pair), reference_similarity(*pair), "extra") for pair in pairs
    ]

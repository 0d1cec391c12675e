"""Tests for source target allocation and the guarantees of systematic sampling."""

import math
import random
from collections import Counter

import pytest

from caudal.llm.mixing import MixConfig, mix_sources, plan_mix, compute_source_targets
from tests.llm.support import documents
from tests.support import get_executed_plan, make_df, collect_dicts, collect_tuples

MIX = MixConfig((1, 2, 3))
SOURCES_SCHEMA = "source string, source_size bigint"


def make_corpus() -> list[dict]:
    rng = random.Random(3)
    sources = ["hot"] * 600 + ["Z"] * 200 + ["é"] * 20 + [None] * 150
    rows = [
        {"source": source, "text": "w " * int(rng.lognormvariate(3, 1))}
        for source in sources
    ]
    rows += [
        {"source": "hot", "text": None},
        {"source": "wordless", "text": " "},
        {"source": "Z", "text": "w " * 900},
    ]
    return rows + [{"doc_id": None, "source": "Z", "text": "twice over"}] * 2


@pytest.fixture(scope="module")
def plan(cluster) -> list[dict]:
    return collect_dicts(plan_mix(documents(cluster, make_corpus()), MIX))


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sources_df = make_df(
        spark, SOURCES_SCHEMA, [("B", 900), ("a", 150), ("c", 10), (None, 140)]
    )
    actual = collect_tuples(
        compute_source_targets(sources_df, MIX), "source", "weight", "target"
    )
    assert actual == [(None, 1, 360), ("B", 1, 360), ("a", 2, 450), ("c", 3, 30)]


def test_named_weights_cap_targets_when_sources_are_too_small(spark):
    sources_df = make_df(
        spark, SOURCES_SCHEMA, [("a", 100), ("unlisted", 800), (None, 100)]
    )
    actual = collect_tuples(
        compute_source_targets(sources_df, MixConfig({"a": 3, None: 1}, max_repeats=2)),
        "source",
        "target",
    )
    assert actual == [(None, 200), ("a", 200), ("unlisted", 0)]


@pytest.mark.parametrize("source", ["hot", "Z", "é", None])
def test_sampled_size_is_within_one_document_of_target(plan, source):
    rows = [row for row in plan if row["source"] == source]
    source_size = sum(row["size"] for row in rows)
    target = rows[0]["target"]
    assert {row["source_size"] for row in rows} == {source_size}
    assert (
        {row["copies"] for row in rows}
        <= {math.floor(target / source_size), math.ceil(target / source_size)}
        <= {0, 1, 2, 3}
    )
    assert abs(sum(row["taken"] for row in rows) - target) <= max(
        row["size"] for row in rows
    )
    assert (
        abs(sum(row["copies"] for row in rows) - len(rows) * target / source_size) < 2
    )


def test_plan_covers_every_row_and_targets_sum_to_corpus_size(plan):
    assert len(plan) == len(make_corpus())
    targets = {row["source"]: row["target"] for row in plan}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in plan))
    assert targets["wordless"] == 0


def test_mix_matches_plan_under_different_partitioning(spark, plan):
    docs_df = documents(spark, make_corpus())
    mixed_df = mix_sources(docs_df, MIX)
    assert mixed_df.columns == docs_df.columns
    expected_counts = Counter(
        (row["doc_id"], "extra") for row in plan for _ in range(row["copies"])
    )
    assert Counter(collect_tuples(mixed_df, "doc_id", "copies")) == expected_counts


def test_sources_of_identical_rows_meet_their_targets(cluster):
    rows = [
        {"doc_id": None, "source": "a", "text": "same row"},
        {"doc_id": 7, "source": "b", "text": "same row"},
    ]
    docs_df = documents(cluster, rows * 300)
    copy_counts = Counter(collect_tuples(plan_mix(docs_df, MIX), "source", "copies"))
    assert copy_counts == {("a", 0): 100, ("a", 1): 200, ("b", 1): 200, ("b", 2): 100}
    mixed_df = mix_sources(docs_df, MIX)
    assert mixed_df.columns == docs_df.columns
    assert Counter(collect_tuples(mixed_df, "doc_id", "source", "row")) == {
        (None, "a", "extra"): 200,
        (7, "b", "extra"): 400,
    }


@pytest.mark.parametrize("weights", [(), (1, -1)])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixConfig(weights)


def test_copy_counts_match_one_systematic_sample_per_source(plan):
    """With documents sorted by ascending size, a single start offset reproduces the copy count for every size."""
    for source in ("hot", "Z", "é", None):
        rows = sorted(
            (row for row in plan if row["source"] == source),
            key=lambda row: row["size"],
        )
        sampling_rate = rows[0]["target"] / rows[0]["source_size"]
        cumulative_copies = 0
        offsets = []
        for row_number, (row, next_row) in enumerate(
            zip(rows, [*rows[1:], {"size": None}], strict=True), start=1
        ):
            cumulative_copies += row["copies"]
            if row["size"] != next_row["size"]:
                offsets.append(cumulative_copies - row_number * sampling_rate)
        assert max(*offsets, 0) < min(*offsets, 0) + 1 + 1e-9


def test_mix_does_not_shuffle_texts_and_preserves_very_long_text(cluster, monkeypatch):
    monkeypatch.setattr("caudal.llm.shelves.SHELF_BITS", 2)
    texts = ["long " * 300_000, *(f"text {i}" for i in range(30))]
    mixed_df = mix_sources(documents(cluster, texts), MixConfig([1], scale=2))
    assert collect_tuples(mixed_df, "doc_id", "text") == sorted(
        list(enumerate(texts)) * 2
    )
    assert "Exchange" not in get_executed_plan(mixed_df).split("FileScan")[0]

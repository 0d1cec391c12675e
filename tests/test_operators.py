"""Tests that compare the operators with brute-force results on skewed data spread over multiple partitions."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, explode, lit, when

from caudal.functions.draws import RandomColumnGenerator
from caudal.operators.bounded import collect_distinct_values
from caudal.operators.combine import lookup
from caudal.operators.components import connected_components
from caudal.operators.numbering import (
    ROWS_PER_CHUNK,
    explode_by_count,
    with_row_number,
    reserve_id_ranges,
)
from caudal.operators.quantiles import with_group_quantiles
from caudal.operators.sampling import (
    MAX_TOP_N_ROWS,
    CandidatePools,
    exact_sample,
    first_keys,
)
from caudal.operators.trailing import with_trailing_totals
from caudal.operators.versions import (
    first_per_key,
    latest_per_key,
    with_duplicate_stats,
)
from tests.support import (
    assert_equal_proportions,
    make_df,
    collect_dicts,
    make_session,
    collect_tuples,
)

KEYED_SCHEMA = "row_id bigint, key string, value bigint"


def make_skewed_rows(count: int = 600) -> list[tuple]:
    rng = random.Random(7)
    keys = ["hot"] * 6 + [None, "", "a", "b"]
    rows = [
        (row_id, rng.choice(keys), rng.randrange(9))
        for row_id in rng.sample(range(10**6), count)
    ]
    return [*rows, (-1, "alone", 4)]


def test_collect_distinct_values_raises_above_limit(spark):
    assert collect_distinct_values(
        spark.range(10), when(col("id") > 0, col("id") % 3), most=3
    ) == [0, 1, 2]
    with pytest.raises(ValueError, match="at most 3"):
        collect_distinct_values(spark.range(4), "id", most=3)


def test_lookup_is_null_safe_only_when_requested(spark):
    facts_df = make_df(spark, "key string", [("",), (None,), ("x",)])
    lookup_df = make_df(
        spark, "key string, name string", [("", "empty"), (None, "null")]
    )
    assert collect_tuples(lookup(facts_df, lookup_df, ["key"])) == [
        (None, None),
        ("", "empty"),
        ("x", None),
    ]
    assert collect_tuples(lookup(facts_df, lookup_df, ["key"], nulls_match=True)) == [
        (None, "null"),
        ("", "empty"),
        ("x", None),
    ]


def test_deduplication_and_duplicate_stats_per_key(spark):
    df = make_df(
        spark,
        KEYED_SCHEMA,
        [
            (5, "k", 1),
            (2, "k", None),
            (9, "k", 3),
            (4, None, 0),
            (6, None, 0),
            (7, "j", 0),
        ],
    )
    assert (2, "k", None) in collect_tuples(first_per_key(df, ["key"]))
    assert collect_tuples(latest_per_key(df, ["key"]), "row_id") == [(6,), (7,), (9,)]
    duplicates_df = with_duplicate_stats(df, ["key"], "copies").filter(
        col("copies").isNotNull()
    )
    assert collect_tuples(duplicates_df, "row_id", "copies.*") == [
        (2, 3, 2, 9),
        (5, 3, 2, 9),
        (9, 3, 2, 9),
    ]


def test_exact_sample_rejects_size_above_single_task_limit(spark):
    with pytest.raises(ValueError, match="at most"):
        exact_sample(
            spark.range(1).toDF("row_id"), MAX_TOP_N_ROWS + 1, seed=1, purpose="test"
        )


@pytest.mark.parametrize("by", [[], ["key"]])
def test_row_numbers_are_consecutive_across_partitions(cluster, by):
    rows = make_skewed_rows()
    running_counts = Counter()
    expected = []
    group_sizes = Counter(key if by else None for _, key, _ in rows)
    for row_id, key, _ in sorted(rows, key=lambda row: (-row[2], row[0])):
        group = key if by else None
        running_counts[group] += 1
        expected.append((row_id, running_counts[group], group_sizes[group]))
    numbered_df = with_row_number(
        make_df(cluster, KEYED_SCHEMA, rows),
        "number",
        [desc("value"), "row_id"],
        by,
        "size",
    )
    assert collect_tuples(numbered_df, "row_id", "number", "size") == sorted(expected)


def test_reserved_id_ranges_are_contiguous_regardless_of_partitioning(spark, cluster):
    def collect_id_ranges(session) -> list[tuple]:
        ranges_df = reserve_id_ranges(
            make_df(session, KEYED_SCHEMA, make_skewed_rows(3_000)),
            "before",
            "row_id",
            col("value"),
        )
        return collect_tuples(ranges_df, "before", "value", "row_id")

    id_ranges = collect_id_ranges(spark)
    ids = [offset + i for offset, count, _ in id_ranges for i in range(count)]
    assert ids == list(range(len(ids)))
    assert collect_id_ranges(cluster) == id_ranges


def test_explode_by_count_across_chunk_boundaries(spark):
    counts = {
        "a": 2,
        "b": 0,
        "c": ROWS_PER_CHUNK + 1,
        "d": -1,
        "e": None,
        "f": ROWS_PER_CHUNK,
    }
    exploded_df = explode_by_count(
        make_df(spark, "key string, size bigint", list(counts.items())),
        col("size"),
        ["key"],
    )
    expected_rows = [
        (key, local_no)
        for key, count in counts.items()
        for local_no in range(1, (count or 0) + 1)
    ]
    assert collect_tuples(exploded_df, "global_no", "key", "local_no") == [
        (n, *row) for n, row in enumerate(expected_rows, 1)
    ]


def test_first_keys_skips_nulls_and_duplicates(spark):
    df = make_df(
        spark, "row_id bigint, key string", list(enumerate(["b", None, "b", "a", "c"]))
    )
    assert collect_tuples(first_keys(df, "key", 2), "place", "key", "first_row_id") == [
        (1, "b", 0),
        (2, "a", 3),
    ]


def test_exact_sample_is_uniform_and_reproducible(spark):
    df = spark.range(20_000).toDF("row_id")
    sample = collect_tuples(exact_sample(df, 2_000, 42, "test"), "draw_no", "row_id")
    assert [draw_no for draw_no, _ in sample] == list(range(1, 2_001))
    assert len({row_id for _, row_id in sample}) == 2_000
    assert_equal_proportions([row_id // 5_000 for _, row_id in sample], range(4))
    assert (
        collect_tuples(
            exact_sample(df.repartition(3), 2_000, 42, "test"), "draw_no", "row_id"
        )
        == sample
    )
    assert (
        collect_tuples(exact_sample(df, 2_000, 43, "test"), "draw_no", "row_id")
        != sample
    )
    assert exact_sample(df.limit(5), 9, 42, "test").count() == 5


@pytest.mark.parametrize("fallback", [[], [(7, None, 30), (8, None, 31)]])
def test_candidates_are_sampled_uniformly_from_matching_or_fallback_pool(
    cluster, fallback
):
    candidates = [(1, "a", 10), (4, "a", 11), (2, "b", 20), (6, "a", 12), *fallback]
    pools = CandidatePools(make_df(cluster, KEYED_SCHEMA, candidates), "key", "row_id")
    df = cluster.range(2_000).withColumn(
        "key", explode(lit(["a", "b", "poolless", None]))
    )
    sampled_values = defaultdict(list)
    for row in collect_dicts(
        pools.draw(
            pools.locate(df), RandomColumnGenerator(1, "test", "id").unit("parent")
        )
    ):
        sampled_values[row["key"], row["pool_size"]].append(row["value"])
    assert_equal_proportions(sampled_values["a", 3], [10, 11, 12])
    assert_equal_proportions(sampled_values["b", 1], [20])
    for key in ("poolless", None):
        assert_equal_proportions(
            sampled_values[key, len(fallback)], [30, 31] if fallback else [None]
        )


def test_group_quantiles_match_numpy(cluster):
    rows = [(row_id, key, row_id % 997) for row_id, key, _ in make_skewed_rows()]
    probabilities = {"low": 0.25, "high": 0.9}
    result = collect_dicts(
        with_group_quantiles(
            make_df(cluster, KEYED_SCHEMA, rows),
            ["key"],
            "value",
            "row_id",
            probabilities,
            "size",
        )
    )
    assert len(result) == len(rows)
    for row in result:
        values = [value for _, key, value in rows if key == row["key"]]
        assert [row["size"], row["low"], row["high"]] == pytest.approx(
            [len(values), *np.quantile(values, [0.25, 0.9])]
        )


def test_trailing_totals_match_brute_force(cluster):
    start = datetime(1969, 12, 31, 21, tzinfo=timezone.utc)
    window_duration = timedelta(minutes=45)
    events = [
        (row_id, key or "other", value, start + timedelta(minutes=row_id % 400))
        for row_id, key, value in make_skewed_rows()
    ]

    def compute_window_totals(key: str, time: datetime) -> tuple[int, int]:
        values = [
            value
            for _, event_key, value, event_time in events
            if event_key == key and time - window_duration < event_time <= time
        ]
        return len(values), sum(values)

    events_df = make_df(cluster, f"{KEYED_SCHEMA}, time timestamp", events)
    totals_df = with_trailing_totals(
        events_df, "key", "time", "value", window_duration // timedelta(microseconds=1)
    )
    expected = sorted(
        (row_id, *compute_window_totals(key, time)) for row_id, key, _, time in events
    )
    assert collect_tuples(totals_df, "row_id", "window_rows", "window_sum") == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    small_batch_session = make_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "60"}
    )
    rng = random.Random(11)
    chain = [f"chain {number}" for number in rng.sample(range(900), 900)]
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [("hub", f"spoke {number}") for number in range(700)]
    edges += [(f"n{rng.randrange(900)}", f"n{rng.randrange(900)}") for _ in range(500)]
    edges += [("😀", "￮"), ("￮", "😀"), ("", "loop"), ("self", "self"), *edges[:50]]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        make_df(small_batch_session, "a string, b string", edges),
        "a",
        "b",
        edges_in_memory=100,
    )
    assert collect_tuples(result_df) == sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )

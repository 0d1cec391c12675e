"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import col, when, xxhash64

from caudal import jobs
from caudal.operators.versions import with_duplicate_stats
from caudal.plans.quality.rules import refers_to, find_violations
from caudal.plans.views import with_customer_columns
from tests.support import get_executed_plan, make_session

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "BroadcastExchange",
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return facts and customers where one customer has a third of the fact rows, with AQE thresholds scaled to fit."""
    session = make_session(
        spark,
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        },
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000)
    facts_df = session.range(90_000, numPartitions=8).select(
        xxhash64("id").alias("row_id"), skewed_key.cast("string").alias("customer_id")
    )
    customers_df = session.range(6_000).select(
        col("id").alias("row_id"),
        (col("id") % 4_990).cast("string").alias("customer_id"),
        "id",
    )
    return facts_df, customers_df


@pytest.mark.parametrize(
    "join",
    [
        pytest.param(
            lambda facts_df, customers_df: with_customer_columns(
                facts_df, customers_df, "id"
            ),
            id="customer master",
        ),
        pytest.param(
            lambda facts_df, _: with_duplicate_stats(
                facts_df, ["customer_id"], "copies"
            ),
            id="copies of a key",
        ),
        pytest.param(
            lambda facts_df, customers_df: find_violations(
                facts_df, refers_to("customer_id", customers_df)
            ),
            id="orphans",
        ),
    ],
)
def test_hot_key_triggers_skew_join_optimization(skewed, join):
    assert "SortMergeJoin(skew=true)" in get_executed_plan(join(*skewed))


def test_transactions_are_partially_deduplicated_before_shuffle(cluster, tiny):
    plan = get_executed_plan(jobs.customer_overview(cluster, tiny))
    assert re.search(
        r"Exchange hashpartitioning\(transaction_id.*\n.*WindowGroupLimit.*Partial",
        plan,
    )


def test_risk_metrics_prune_columns_push_down_filters_and_shuffle_once(cluster, tiny):
    plan = get_executed_plan(jobs.portfolio_risk_metrics(cluster, tiny))
    assert plan.count("Exchange") == 1
    assert "GreaterThanOrEqual(days_past_due,0)" in plan
    assert "customer_id" not in plan and "loan_id" not in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.check_range,
        jobs.check_domain,
        pytest.param(
            partial(jobs.column_masking, salt="made up for the test"),
            id="column_masking",
        ),
        jobs.track_catalog,
        jobs.loan_balances,
    ],
)
def test_row_level_jobs_do_not_shuffle(cluster, tiny, job):
    assert "Exchange" not in get_executed_plan(job(cluster, tiny))


@pytest.mark.parametrize(
    "job",
    [
        jobs.branch_daily_activity,
        jobs.first_match_join,
        jobs.generate_loans,
        jobs.reconcile_unreferenced,
        jobs.roll_rates,
        jobs.row_filtering,
        jobs.score_discrimination,
    ],
)
def test_jobs_avoid_broadcasts_cross_joins_and_python_udfs(cluster, tiny, job):
    plan = get_executed_plan(job(cluster, tiny))
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


def test_defect_injection_avoids_sort_merge_join(cluster, tiny):
    assert "SortMergeJoin" not in get_executed_plan(
        jobs.plant_transaction_defects(cluster, tiny)
    )


def test_json_is_parsed_once_with_a_fallback_on_failure(cluster, tiny):
    plan = get_executed_plan(jobs.track_lookup(cluster, tiny))
    assert plan.count("from_json") == 2 and re.search(
        r"coalesce\(.*from_json.*from_json", plan
    )

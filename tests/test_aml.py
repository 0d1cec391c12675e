"""Tests for AML alert rules on synthetic customers and for behaviour clustering invariants."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from caudal import bank, jobs
from caudal.plans.aml.alerts import AlertThresholds
from tests.support import run_duckdb_query, collect_dicts, collect_tuples, write_tables

CHANNEL_USAGE_SQL = """
    SELECT customer_id, list(channel) AS channels
    FROM (FROM fact_transacciones QUALIFY row_id = max(row_id) OVER (PARTITION BY transaction_id))
    WHERE status = 'Aprobada' AND customer_id IS NOT NULL
        AND channel IN ('Sucursal', 'App', 'ATM', 'Web', 'Corresponsal')
    GROUP BY customer_id
"""


def write_payments(data_dir, **payments_by_customer: list[tuple[int, float]]) -> str:
    rows = [
        {
            "customer_id": customer_id,
            "transaction_date": date(2026, 1, day),
            "amount": amount,
            "status": "Aprobada",
        }
        for customer_id, payments in payments_by_customer.items()
        for day, amount in payments
    ]
    return write_tables(
        data_dir,
        fact_transacciones=[
            row | {"transaction_id": str(n)} for n, row in enumerate(rows)
        ],
    )


def test_alert_rules_at_threshold_boundaries(spark, tmp_path):
    # These five days have a mean of 100.10 and a sample standard deviation of exactly 10.
    baseline = [(1, 90.1), (2, 90.1), (3, 100.1), (4, 110.1), (5, 110.1)]
    data_dir = write_payments(
        tmp_path,
        large=[(1, 10_000.0), (1, 9_999.99)],
        within_week=[(1, 9_000.0), (4, 9_000.0), (7, 7_000.0)],
        over_week=[(1, 9_000.0), (4, 9_000.0), (8, 9_000.0)],
        at_ceiling=[*baseline, (31, 130.1)],
        over_ceiling=[*baseline, (31, 130.11)],
        short_history=[*baseline[1:], (31, 5_000.0)],
    )
    assert collect_tuples(jobs.aml_alerts(spark, data_dir)) == [
        ("large", date(2026, 1, 1), "large_amount", 1, Decimal(10_000)),
        ("over_ceiling", date(2026, 1, 31), "spike", 1, Decimal("130.11")),
        ("within_week", date(2026, 1, 7), "structuring", 3, Decimal(25_000)),
    ]


def test_thresholds_are_configurable_and_rerun_overwrites_alerts(spark, tmp_path):
    data_dir = write_payments(
        tmp_path / "data", modest=[(1, 60.0), (2, 60.0), (2, 100.0)]
    )
    thresholds = AlertThresholds(
        reporting_limit=100, structuring_floor=50, structuring_count=2
    )
    for _ in range(2):
        jobs.aml_alerts(spark, data_dir, str(tmp_path), limits=thresholds)
    alerts_df = spark.read.parquet(str(tmp_path / "aml_alerts"))
    assert collect_tuples(alerts_df, "rule", "amount") == [
        ("large_amount", 100),
        ("structuring", 120),
    ]


@pytest.mark.parametrize("bank_name", ["large", "awkward"])
def test_clusters_are_consistent_compact_and_deterministic(
    spark, cluster, request, bank_name
):
    data_dir = request.getfixturevalue(bank_name)
    channel_usage = {
        row["customer_id"]: row["channels"]
        for row in run_duckdb_query(data_dir, CHANNEL_USAGE_SQL).to_pylist()
    }
    profiles = {
        customer_id: tuple(
            channels.count(channel) / len(channels) for channel in bank.CHANNELS
        )
        for customer_id, channels in channel_usage.items()
    }

    def compute_centroid_distances(cluster_by_customer: dict) -> dict[str, float]:
        members = defaultdict(list)
        for customer_id, cluster_no in cluster_by_customer.items():
            members[cluster_no].append(profiles[customer_id])
        centroids = {
            cluster_no: np.mean(points, axis=0)
            for cluster_no, points in members.items()
        }
        return {
            customer_id: float(
                np.linalg.norm(profiles[customer_id] - centroids[cluster_no])
            )
            for customer_id, cluster_no in cluster_by_customer.items()
        }

    rows = collect_dicts(jobs.aml_behaviour_clusters(spark, data_dir))
    assignments = {row["customer_id"]: row["cluster_no"] for row in rows}
    assert len(rows) == len(assignments) == len(channel_usage)
    assert all(
        row["transactions"] == len(channel_usage[row["customer_id"]]) for row in rows
    )
    assert set(assignments.values()) <= set(range(5))
    assert len(
        {
            (profiles[customer_id], cluster_no)
            for customer_id, cluster_no in assignments.items()
        }
    ) == len(set(profiles.values()))
    assert {row["customer_id"]: row["distance"] for row in rows} == pytest.approx(
        compute_centroid_distances(assignments), abs=1e-7
    )
    main_channel_distances = compute_centroid_distances(
        {customer_id: np.argmax(profile) for customer_id, profile in profiles.items()}
    )
    assert sum(row["distance"] ** 2 for row in rows) <= sum(
        distance**2 for distance in main_channel_distances.values()
    )
    assert (
        dict(
            collect_tuples(
                jobs.aml_behaviour_clusters(cluster, data_dir),
                "customer_id",
                "cluster_no",
            )
        )
        == assignments
    )


def test_empty_input_returns_no_clusters(spark, tmp_path):
    assert jobs.aml_behaviour_clusters(spark, write_tables(tmp_path)).isEmpty()


def test_warns_when_clustering_does_not_converge(spark, awkward):
    with pytest.warns(RuntimeWarning, match="not settled"):
        jobs.aml_behaviour_clusters(spark, awkward, most_steps=0)

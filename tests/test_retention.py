"""Tests comparing sketch-based retention estimates with exact set counts."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from caudal import bank, jobs
from caudal.plans.reporting.retention import (
    SKETCH_BITS,
    build_monthly_sketches,
    compute_retention,
)
from caudal.sources.schemas import TRANSACTIONS
from caudal.sources.storage import materialize
from tests.support import read_input_rows, collect_tuples, write_tables


def collect_exact_counts(rows: list[dict]) -> list[tuple]:
    active_customers = defaultdict(set)
    for row in rows:
        if (
            row["status"] == bank.APPROVED
            and row["customer_id"] is not None
            and (day := row["transaction_date"])
        ):
            for product in (row["product"], "ALL"):
                active_customers[day.year * 12 + day.month - 1, product].add(
                    row["customer_id"]
                )
    months = [month for month, _ in active_customers]
    results = []
    for month in range(min(months) + 1, max(months) + 1):
        for product in sorted([*bank.ACCOUNT_PRODUCTS, "ALL"]):
            current = active_customers[month, product]
            previous = active_customers[month - 1, product]
            counts = (
                len(current & previous),
                len(current - previous),
                len(previous - current),
            )
            results.append((date(month // 12, month % 12 + 1, 1), product, *counts))
    return results


def make_monthly_activity(month: int, *customer_ids: str) -> list[dict]:
    base_fields = {"transaction_date": date(2026, month, 9), "status": bank.APPROVED}
    return [base_fields | {"customer_id": customer_id} for customer_id in customer_ids]


def test_low_cardinality_counts_are_exact_including_empty_months(spark, awkward, small):
    for data_dir in (awkward, small):
        assert collect_tuples(
            jobs.approx_customer_retention(spark, data_dir)
        ) == collect_exact_counts(read_input_rows(data_dir, TRANSACTIONS))


def test_high_cardinality_estimates_are_within_two_percent_with_bounded_sketch_size(
    spark,
):
    def make_month_df(month: int, start_id: int, end_id: int):
        literals = {
            "transaction_date": date(2026, month, 1),
            "status": bank.APPROVED,
            "product": "other",
        }
        customers_df = spark.range(start_id, end_id).select(
            col("id").cast("string").alias("customer_id")
        )
        return customers_df.withColumns(
            {name: lit(value) for name, value in literals.items()}
        )

    df = make_month_df(1, 0, 600_000).union(make_month_df(2, 400_000, 1_100_000))
    sketches_df = materialize(build_monthly_sketches(df))
    assert (
        sketches_df.agg(F.max(length("sketch"))).first()[0] <= 8 * 2**SKETCH_BITS + 32
    )
    estimates = collect_tuples(compute_retention(sketches_df))
    assert estimates[0][2:] == pytest.approx(
        (200_000, 500_000, 400_000), abs=0.02 * 1_100_000
    )
    assert (
        collect_tuples(
            compute_retention(
                build_monthly_sketches(
                    df.union(make_month_df(2, 400_000, 500_000)).repartition(3)
                )
            )
        )
        == estimates
    )


def test_incremental_run_reuses_persisted_sketches_for_earlier_months(spark, tmp_path):
    def run_job(rows: list[dict], **options) -> list[tuple]:
        data_dir = write_tables(tmp_path / "data", fact_transacciones=rows)
        retention_df = jobs.approx_customer_retention(
            spark, data_dir, str(tmp_path), **options
        )
        return collect_tuples(retention_df.filter("product = 'ALL'").drop("product"))

    assert run_job([]) == run_job(make_monthly_activity(1, "a", "b", "")) == []
    assert run_job(
        make_monthly_activity(3, "", "c"), since=date(2026, 3, 31), months_apart=2
    ) == [(date(2026, 3, 1), 1, 1, 2)]

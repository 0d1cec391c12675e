"""Tests comparing approximate aggregates with exact values, and forecasts with actuals."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from statistics import mean

import pytest
from pyspark.sql.functions import col, date_add, floor, lit, log10

from caudal import jobs
from caudal.plans.reporting.countries import compute_year_over_year
from caudal.plans.reporting.estimates import estimate_trailing_active_customers
from caudal.sources.schemas import KPIS
from tests.awkward_bank import COUNTRIES
from tests.support import (
    NAN,
    run_duckdb_query,
    collect_dicts,
    table,
    collect_tuples,
    write_tables,
)

EXACT_ACTIVE_CUSTOMERS_SQL = """
    WITH counted AS (
        SELECT customer_id, unnest([if(channel = 'ALL', NULL, channel), 'ALL']) AS under, transaction_date
        FROM fact_transacciones WHERE status = 'Aprobada' AND customer_id IS NOT NULL
    )
    SELECT transaction_date + age::INT AS day, under, count(*) AS n, count(DISTINCT customer_id) AS customers
    FROM counted, range(30) t(age) GROUP BY ALL
"""
SORTED_AMOUNTS_SQL = """
    SELECT country_code, segment, list(amount ORDER BY amount) AS amounts
    FROM fact_transacciones
    LEFT JOIN (FROM dim_clientes QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)) USING (customer_id)
    WHERE status = 'Aprobada' AND amount > 0 AND NOT isnan(amount) GROUP BY ALL
"""


@pytest.fixture(params=["large", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_customer_estimates_are_within_five_percent(spark, data_dir):
    exact = {
        (row["day"], row["under"]): row
        for row in run_duckdb_query(data_dir, EXACT_ACTIVE_CUSTOMERS_SQL).to_pylist()
    }
    estimates = collect_dicts(jobs.approx_active_customers(spark, data_dir))
    assert (
        len(estimates)
        == len({(row["activity_date"], row["channel"]) for row in estimates})
        == 485 * 6
    )
    for row in estimates:
        expected = exact.get(
            (row["activity_date"], row["channel"]), {"n": 0, "customers": 0}
        )
        assert row["transactions"] == expected["n"]
        assert (
            abs(row["active_customers"] - expected["customers"])
            <= 0.05 * expected["customers"]
        )


def test_estimates_are_invariant_to_duplicates_and_row_order(spark):
    start_date = date(2026, 1, 1)
    df = spark.range(60_000, numPartitions=1).select(
        col("id").cast("string").alias("customer_id"),
        date_add(lit(start_date), floor(log10(col("id") + 1)).cast("int")).alias(
            "transaction_date"
        ),
        lit("Aprobada").alias("status"),
        lit("App").alias("channel"),
    )

    def collect_estimates(transactions_df) -> list[tuple]:
        active_df = estimate_trailing_active_customers(
            transactions_df, start_date, start_date + timedelta(days=6), days=2
        )
        return collect_tuples(active_df, "activity_date", "channel", "active_customers")

    assert collect_estimates(
        df.union(df.limit(999)).repartition(7)
    ) == collect_estimates(df)


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    exact = run_duckdb_query(data_dir, SORTED_AMOUNTS_SQL).to_pylist()
    amounts_by_group = {
        (row["country_code"], row["segment"]): row["amounts"] for row in exact
    }
    estimates = collect_dicts(jobs.approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        amounts = amounts_by_group[row["country_code"], row["segment"]]
        assert (row["transactions"], row["min_amount"], row["max_amount"]) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            tolerance = 0.001 * len(amounts) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )


def test_year_over_year_growth_handles_leap_day(spark):
    portfolio_by_date = {
        date(2024, 2, 28): 100.0,
        date(2024, 2, 29): 200.0,
        date(2025, 2, 28): 110.0,
    }
    kpis_df = table(
        spark,
        KPIS,
        [
            {"country_code": "NI", "kpi_date": d, "total_portfolio": p}
            for d, p in portfolio_by_date.items()
        ],
    )
    assert collect_tuples(compute_year_over_year(kpis_df), "growth") == [
        (None,),
        (None,),
        (pytest.approx(0.1),),
    ]


def test_forecast_outperforms_seasonal_naive_baseline(spark, small):
    yoy_by_key = {
        (row["country_code"], row["kpi_date"]): row
        for row in collect_dicts(jobs.portfolio_yoy_growth(spark, small))
    }
    forecasts = collect_dicts(jobs.portfolio_forecast(spark, small))
    assert len(forecasts) == 8 * 120
    errors = [
        (abs(row["forecast"] / row["actual"] - 1), abs(prior / row["actual"] - 1))
        for row in forecasts
        if row["actual"]
        and (
            prior := yoy_by_key[row["country_code"], row["kpi_date"]]["prior_portfolio"]
        )
    ]
    assert len(errors) > 800
    assert mean(model_error for model_error, _ in errors) < 0.5 * mean(
        naive_error for _, naive_error in errors
    )


def test_forecast_handles_sparse_history_without_data_leakage(spark, tmp_path):
    def make_kpi(country_code: str, kpi_date: date, portfolio: float) -> dict:
        return {
            "country_code": country_code,
            "kpi_date": kpi_date,
            "total_portfolio": portfolio,
        }

    constant_kpis = [
        make_kpi("NI", date(2024, 1, 1) + timedelta(days=offset), 100.0)
        for offset in range(0, 730, 3)
    ]
    invalid_kpis = [
        make_kpi("NI", date(2025, 2, day), value)
        for day, value in [(1, 1e9), (2, NAN), (3, 0.0)]
    ]
    future_kpis = [
        make_kpi(country_code, date(2026, 1, 5), 7.0)
        for country_code in ("NI", "CR", "PA")
    ]
    kpis = [
        *constant_kpis,
        *invalid_kpis,
        make_kpi("CR", date(2025, 6, 1), 50.0),
        *future_kpis,
    ]
    rows = collect_dicts(
        jobs.portfolio_forecast(
            spark, write_tables(tmp_path, dim_paises=COUNTRIES, fact_kpis_diarios=kpis)
        )
    )
    assert len(rows) == 3 * 120
    for row in rows:
        expected_level = {"NI": 100, "CR": 50}.get(row["country_code"])
        assert row["forecast"] == (
            expected_level and pytest.approx(expected_level, rel=0.01)
        )
        assert row["actual"] == (7.0 if row["kpi_date"] == date(2026, 1, 5) else None)

"""Tests for the keys, distributions and relationships of the synthetic tables, regardless of partitioning."""

import math
import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from caudal import bank, jobs
from caudal.plans.synthesis.countries import scale_countries, load_standard_countries
from caudal.plans.synthesis.transactions import draw_transactions
from caudal.session import map_concurrently, run_concurrently
from caudal.sources.catalog import Schema
from caudal.sources.schemas import (
    BANK_TABLES,
    BRANCHES,
    COUNTRIES,
    CUSTOMERS,
    KPIS,
    LOANS,
    TRANSACTIONS,
)
from tests.awkward_bank import make_country
from tests.support import (
    assert_equal_proportions,
    assert_moments,
    assert_same_rows,
    assert_proportions,
    assert_uniform,
    collect_dicts,
    stopping_at,
    read_input_rows,
    table,
    collect_tuples,
    write_tables,
)

DELINQUENCY_BUCKETS = ["Al_Dia", "1-30", "31-60", "61-90", "Mayor_90"]


def column(rows: list[dict], name: str, **filters) -> list:
    return [
        row[name]
        for row in rows
        if all(row[key] == value for key, value in filters.items())
    ]


def read_country_settings(data_dir: str) -> dict[str, dict]:
    sorted_rows = sorted(
        read_input_rows(data_dir, COUNTRIES),
        key=lambda row: (row["country_order"], row["country_code"]),
    )
    return {row["country_code"]: row for row in sorted_rows}


def read_deduplicated_customers(data_dir: str) -> dict[str, dict]:
    latest_first = sorted(
        read_input_rows(data_dir, CUSTOMERS), key=lambda row: -row["row_id"]
    )
    return {
        row["customer_id"]: row
        for row in latest_first
        if row["customer_id"] is not None
    }


def check_and_number_rows(df, country_counts: dict[str, int]) -> list[dict]:
    """Assert that row IDs are sequential across countries and return the rows with a per-country ``local_no``."""
    rows = sorted(collect_dicts(df), key=lambda row: row["row_id"])
    local_keys = [
        (code, i + 1) for code, count in country_counts.items() for i in range(count)
    ]
    assert [(row["row_id"], row["country_code"]) for row in rows] == [
        (row_id, key[0]) for row_id, key in enumerate(local_keys, 1)
    ]
    assert not any(None in row.values() for row in rows)
    return [
        row | {"local_no": key[1]} for row, key in zip(rows, local_keys, strict=True)
    ]


def count_rows_by_country(data_dir: str, table_name: str) -> dict[str, int]:
    counts = Counter(column(read_input_rows(data_dir, table_name), "country_code"))
    return {code: counts[code] for code in read_country_settings(data_dir)}


def test_generate_customers(spark, large):
    countries = read_country_settings(large)
    rows = check_and_number_rows(
        jobs.generate_customers(spark, large), count_rows_by_country(large, CUSTOMERS)
    )
    for row in rows:
        code = row["country_code"]
        assert row["customer_id"] == f"BANK-{code}-CLI-{row['row_id']:06d}"
        assert row["customer_name"] == f"Cliente {code} {row['local_no']:04d}"
        assert row["country_name"] == countries[code]["country_name"]
        assert row["relationship_manager"].endswith(f" ({code})")
    for code, settings in countries.items():
        assert_equal_proportions(
            column(rows, "city", country_code=code), settings["cities"]
        )
        assert len(set(column(rows, "relationship_manager", country_code=code))) == 6
    assert_proportions(
        column(rows, "segment"),
        {"Retail": 0.55, "PYME": 0.25, "Corporativo": 0.1, "Premium": 0.1},
    )
    assert_proportions(
        column(rows, "risk_profile"),
        {"A": 0.3, "B": 0.35, "C": 0.2, "D": 0.1, "E": 0.05},
    )
    assert_proportions(
        column(rows, "kyc_status"), {"Vigente": 0.8, "Vencido": 0.12, "Pendiente": 0.08}
    )
    assert_uniform(
        [(day - date(2010, 1, 1)).days for day in column(rows, "acquisition_date")],
        0,
        5109,
    )
    for risk, score_range in {
        "A": (720, 849),
        "B": (620, 719),
        "C": (520, 619),
        "D": (420, 519),
        "E": (300, 419),
    }.items():
        assert_uniform(column(rows, "credit_score", risk_profile=risk), *score_range)


def test_generate_branches(spark, tmp_path):
    countries = [
        make_country("PA", 2, "Panamá", branches=10_500),
        make_country("CR", 2, "Costa Rica", branches=3),
    ]
    countries.append(make_country("NI", 1, "Nicaragua", branches=0))
    data_dir = write_tables(tmp_path, dim_paises=countries)
    rows = check_and_number_rows(
        jobs.generate_branches(spark, data_dir), {"CR": 3, "PA": 10_500}
    )
    for row in rows:
        assert row["branch_id"] == f"SUC-{row['country_code']}-{row['row_id']:04d}"
        assert row["branch_name"] == f"BANK {row['city']} #{row['local_no']}"
    assert_proportions(
        column(rows, "branch_type"),
        {"Sucursal": 0.4, "Agencia": 0.3, "Corresponsal": 0.2, "Digital": 0.1},
    )
    assert_equal_proportions(
        column(rows, "region"), ["Norte", "Centro", "Sur", "Capital"]
    )
    assert_uniform(column(rows, "latitude"), 10, 12)
    assert_uniform(column(rows, "longitude"), -87, -83)
    assert all(round(value, 6) == value for value in column(rows, "latitude"))


def test_generate_loans(spark, large):
    rows = check_and_number_rows(
        jobs.generate_loans(spark, large), count_rows_by_country(large, LOANS)
    )
    customer_keys = {
        (row["country_code"], row["customer_id"])
        for row in read_input_rows(large, CUSTOMERS)
    }
    repayment_rates = []
    for row in rows:
        row["term"] = (row["maturity_date"] - row["disbursement_date"]).days / 30
        elapsed_ratio = min(
            1, (bank.AS_OF_DATE - row["disbursement_date"]).days / 30 / row["term"]
        )
        balance_ratio = row["outstanding_balance"] / row["original_amount"]
        assert (
            max(0, 1 - 1.2 * elapsed_ratio) - 1e-4
            <= balance_ratio
            <= 1 - 0.8 * elapsed_ratio + 1e-4
        )
        repayment_rates += (
            [(1 - balance_ratio) / elapsed_ratio] if elapsed_ratio < 0.8 else []
        )
        assert (
            row["loan_id"]
            == f"BANK-{row['country_code']}-{row['product_type'][:3].upper()}-{row['row_id']:06d}"
        )
        assert (row["country_code"], row["customer_id"]) in customer_keys
        assert all(
            round(row[name], 2) == row[name]
            for name in ("original_amount", "outstanding_balance")
        )
    assert_uniform(repayment_rates, 0.8, 1.2, slack=1e-3)
    assert_uniform(
        [row["monthly_payment"] * row["term"] / row["original_amount"] for row in rows],
        1,
        1.05,
        1e-3,
    )
    assert_uniform(
        [(day - date(2020, 1, 1)).days for day in column(rows, "disbursement_date")],
        0,
        1824,
    )

    products = {
        "Consumo": (0.38, [12, 24, 36, 48, 60], (2_000, 25_000), (0.14, 0.32)),
        "Hipoteca": (0.22, [120, 180, 240, 300], (40_000, 250_000), (0.08, 0.15)),
        "Vehiculo": (0.18, [24, 36, 48, 60], (8_000, 45_000), (0.10, 0.20)),
        "Comercial": (0.14, [12, 24, 36], (10_000, 500_000), (0.10, 0.25)),
        "Tarjeta": (0.08, [12], (500, 10_000), (0.24, 0.48)),
    }
    assert_proportions(
        column(rows, "product_type"), {name: spec[0] for name, spec in products.items()}
    )
    for name, (_, terms, principal_range, rate_range) in products.items():
        assert_equal_proportions(column(rows, "term", product_type=name), terms)
        assert_uniform(
            column(rows, "original_amount", product_type=name), *principal_range
        )
        assert_uniform(column(rows, "interest_rate", product_type=name), *rate_range)


def test_delinquency_distribution_depends_on_risk_profile(spark, large):
    rows = collect_dicts(jobs.generate_loan_delinquency(spark, large))
    customers = read_deduplicated_customers(large)
    loans = read_input_rows(large, LOANS)
    risk_by_loan = {
        row["loan_id"]: customers.get(row["customer_id"], {}).get("risk_profile")
        for row in loans
    }
    weights = {
        "A": [0.90, 0.06, 0.025, 0.01, 0.005],
        "B": [0.82, 0.10, 0.045, 0.025, 0.01],
        "C": [0.65, 0.16, 0.09, 0.065, 0.035],
        "D": [0.42, 0.22, 0.16, 0.12, 0.08],
        "E": [0.20, 0.18, 0.16, 0.18, 0.28],
    }
    actual_risks = sorted((row["loan_id"], row["risk_used"]) for row in rows)
    assert actual_risks == sorted(
        (loan_id, risk if risk in weights else "B")
        for loan_id, risk in risk_by_loan.items()
    )
    for risk, probabilities in weights.items():
        assert_proportions(
            column(rows, "dpd_bucket", risk_used=risk),
            dict(zip(DELINQUENCY_BUCKETS, probabilities, strict=True)),
        )
    dpd_ranges = [range(1), range(1, 30), range(31, 60), range(61, 90)]
    for bucket, dpd_range, status in zip(
        DELINQUENCY_BUCKETS,
        dpd_ranges,
        ["Vigente", "Vigente", "Vencido", "Vencido"],
        strict=False,
    ):
        assert_equal_proportions(
            column(rows, "days_past_due", dpd_bucket=bucket), dpd_range
        )
        assert set(column(rows, "status", dpd_bucket=bucket)) == {status}
    assert_uniform(column(rows, "days_past_due", dpd_bucket="Mayor_90"), 91, 729)
    assert set(column(rows, "status", dpd_bucket="Mayor_90")) == {"Castigado"}


def test_assign_foreign_key_picks_customer_from_same_country(cluster, awkward):
    customer_ids_by_country = defaultdict(list)
    for row in read_input_rows(awkward, CUSTOMERS):
        if row["customer_id"] is not None and row["country_code"] is not None:
            customer_ids_by_country[row["country_code"]].append(row["customer_id"])
    rows = collect_dicts(jobs.assign_foreign_key(cluster, awkward))
    assert sorted(column(rows, "loan_id")) == sorted(
        column(read_input_rows(awkward, LOANS), "loan_id")
    )
    for row in rows:
        assert row["pool_size"] == len(customer_ids_by_country[row["country_code"]])
        assert row["assigned_customer_id"] in (
            customer_ids_by_country[row["country_code"]] or ["BANK-NI-CLI-000001"]
        )


def test_generate_transactions(spark, tiny):
    rows = collect_dicts(jobs.generate_transactions(spark, tiny))
    customers = read_deduplicated_customers(tiny)
    countries = read_country_settings(tiny)
    segment_profiles = defaultdict(
        lambda: (8, 350),
        PYME=(15, 5_000),
        Corporativo=(25, 50_000),
        Premium=(12, 8_000),
    )
    sequence_numbers, log_residuals = [], []
    for row in rows:
        customer = customers[row["customer_id"]]
        code = customer["country_code"] or "NI"
        sequence_numbers.append(
            int(re.fullmatch(rf"TX-{code}-(\d{{8}})", row["transaction_id"])[1])
        )
        base_amount = segment_profiles[customer["segment"]][1] * countries.get(
            code, {}
        ).get("amount_factor", 1)
        log_residuals.append(math.log(row["amount"] / base_amount))
        assert code in row["branch_id"] or code not in countries
        assert date(2025, 1, 1) <= row["transaction_date"] <= date(2026, 4, 30)
        assert (
            round(row["amount"], 2) == row["amount"] >= 1 and row["currency"] == "USD"
        )
    assert sorted(sequence_numbers) == list(range(1, len(rows) + 1))
    assert_moments(log_residuals, 0, 0.6)

    for customer_id, customer in customers.items():
        daily_counts = list(
            Counter(column(rows, "transaction_date", customer_id=customer_id)).values()
        )
        active_prob = segment_profiles[customer["segment"]][0] / 30
        assert_proportions(
            daily_counts + [0] * (485 - len(daily_counts)),
            {0: 1 - active_prob} | dict.fromkeys([1, 2, 3], active_prob / 3),
        )
    channel_weights = {
        "Sucursal": 0.25,
        "App": 0.35,
        "ATM": 0.18,
        "Web": 0.15,
        "Corresponsal": 0.07,
    }
    assert_proportions(column(rows, "channel"), channel_weights)
    assert_proportions(
        column(rows, "status"), {"Aprobada": 0.88, "Rechazada": 0.08, "Pendiente": 0.04}
    )
    assert_equal_proportions(
        column(rows, "transaction_type"), ["Débito", "Crédito", "Transferencia", "Pago"]
    )
    assert_equal_proportions(
        column(rows, "product"),
        ["Cuenta_Ahorros", "Cuenta_Corriente", "Tarjeta_Credito", "Deposito_Plazo"],
    )


def test_branch_assignment_handles_dirty_customer_records(spark):
    branch_ids = [
        "SUC-CR-1",
        "SUC-CR-1",
        "SUC-CR-1",
        "SUC-CR-2",
        "SUC-PA-3",
        "SUC-PA-4",
        "NI-NI-5",
        "SUC-NI-6",
    ]
    customer_rows = [
        ("twice", "CR"),
        ("twice", "PA"),
        ("stateless", None),
        ("lower", "cr"),
        (None, "CR"),
    ]
    customers_df = table(
        spark,
        CUSTOMERS,
        [
            {"customer_id": customer_id, "country_code": code}
            for customer_id, code in customer_rows
        ],
    )
    branches_df = table(
        spark, BRANCHES, [{"branch_id": branch_id} for branch_id in branch_ids]
    )
    rows = collect_dicts(
        draw_transactions(
            customers_df, branches_df, load_standard_countries(spark), seed=1
        ).rows
    )
    assert set(column(rows, "customer_id")) == {"twice", "stateless", "lower"}
    assert_equal_proportions(
        column(rows, "branch_id", customer_id="twice"), ["SUC-CR-1", "SUC-CR-2"]
    )
    assert_equal_proportions(
        column(rows, "branch_id", customer_id="stateless"), ["NI-NI-5", "SUC-NI-6"]
    )
    assert_equal_proportions(
        column(rows, "branch_id", customer_id="lower"), branch_ids[2:7]
    )


def test_generate_daily_kpis(spark, tiny):
    rows = collect_dicts(jobs.generate_daily_kpis(spark, tiny))
    countries = read_country_settings(tiny)
    assert (
        len({(row["country_code"], row["kpi_date"]) for row in rows})
        == len(rows)
        == len(countries) * 851
    )
    samples = defaultdict(list)
    for row in rows:
        settings = countries[row["country_code"]]
        day = row["kpi_date"]
        portfolio = row["total_portfolio"]
        seasonal_factor = [
            0.95,
            0.90,
            0.97,
            1,
            1.02,
            1,
            1.03,
            1.01,
            0.98,
            1,
            1.04,
            1.08,
        ][day.month - 1]
        expected_portfolio = (
            settings["base_portfolio"]
            * (1 + 0.04 * (day - date(2024, 1, 1)).days / 365)
            * seasonal_factor
        )
        samples["level"].append(portfolio / expected_portfolio)
        samples["npl"].append(row["npl_ratio"] - settings["npl_base"])
        samples["disbursed"].append(
            row["new_disbursements"] / portfolio / seasonal_factor
        )
        samples["collected"].append(row["collections"] / portfolio)
        samples["provisioned"].append(
            row["provision_expense"] / portfolio / row["npl_ratio"]
        )
        assert (
            int(0.75 * settings["customers"])
            <= row["active_customers"]
            < 0.95 * settings["customers"]
        )
        assert (row["yoy_portfolio_growth"] is None) == (day.year == 2024)
    assert_moments(samples["level"], 1, 0.03)
    assert_moments(samples["npl"], 0, 0.003)
    assert_uniform(samples["disbursed"], 0.008, 0.025, 1e-6)
    assert_uniform(samples["collected"], 0.005, 0.015, 1e-6)
    assert_uniform(samples["provisioned"], 0.15, 0.30, 1e-6)
    assert_equal_proportions(column(rows, "new_customers"), range(8))
    assert_moments(
        [value for value in column(rows, "yoy_portfolio_growth") if value is not None],
        0.04,
        0.02,
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.generate_customers,
        jobs.generate_branches,
        jobs.generate_transactions,
        jobs.generate_loans,
        jobs.generate_loan_delinquency,
        jobs.generate_daily_kpis,
    ],
)
def test_output_depends_on_seed_but_not_partitioning(spark, cluster, awkward, job):
    runs = [(spark, 42), (cluster, 42), (spark, 7)]
    baseline, repartitioned, reseeded = map_concurrently(
        spark, lambda run: collect_tuples(job(run[0], awkward, seed=run[1])), runs
    )
    assert repartitioned == baseline != reseeded


def test_scale_countries_scales_standard_settings(spark):
    totals_df = (
        scale_countries(load_standard_countries(spark), 10)
        .groupBy()
        .sum("customers", "branches", "base_portfolio")
    )
    assert collect_tuples(totals_df) == [(24_000, 136, 522_000 * 25_000)]


def test_scorecard_reports_exactly_the_injected_defects(spark, tmp_path):
    report_df = jobs.build_bank_dataset(spark, None, str(tmp_path), schema="standard")
    assert dict(collect_tuples(report_df, "table_name", "row_count")) == {
        CUSTOMERS: 2_400,
        BRANCHES: 136,
        TRANSACTIONS: pytest.approx(2_400 * 383, rel=0.1),
        LOANS: 52_200,
        KPIS: 6_808,
    }
    assert (
        len(list(tmp_path.glob(f"{TRANSACTIONS}.parquet/transaction_month=20*"))) == 16
    )
    # Both rows that share a duplicate ID count as failures.
    expected_failures = [
        10,
        6,
        2 * 5,
        15,
        18,
        8,
        2 * 3,
        10,
        150,
        30,
        60,
        25,
        8,
        4,
        10,
        5,
        12,
        8,
        5,
        3,
        6,
    ]
    actual_failures = collect_tuples(
        jobs.quality_scorecard(spark, str(tmp_path)), "rule_no", "rows_failed"
    )
    assert actual_failures == list(enumerate(expected_failures, start=1))


def test_build_bank_dataset_recovers_from_interrupted_run(
    spark, cluster, awkward, tmp_path
):
    def build(session, schema_name: str, **options):
        return jobs.build_bank_dataset(
            session, awkward, str(tmp_path / schema_name), schema=schema_name, **options
        )

    with stopping_at(Schema, "publish", 2):
        build(spark, "twice", seed=7)
    report, _ = run_concurrently(
        spark,
        lambda: collect_tuples(build(spark, "once")),
        lambda: build(cluster, "twice"),
    )

    transaction_count = spark.table(f"once.{TRANSACTIONS}").count()
    # Five of the 90 customers have a duplicate ID, and transactions are generated per distinct ID.
    assert transaction_count == pytest.approx(85 * 383, rel=0.1)
    assert {name: counts for name, *counts in report} == {
        CUSTOMERS: [90, 54],
        BRANCHES: [36, 21],
        TRANSACTIONS: [transaction_count, 265],
        LOANS: [120, 39],
        KPIS: [3 * 851, 22],
    }
    for name in BANK_TABLES:
        assert_same_rows(cluster.table(f"twice.{name}"), spark.table(f"once.{name}"))

"""Tests for defect injection: affected row counts, modified columns and manifest entries."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from caudal import bank, jobs
from caudal.plans.defects.catalogue import standard_defects
from caudal.plans.defects.injectors import inject_duplicate_keys
from caudal.plans.defects.planting import (
    apply_defects,
    sample_targets,
    sample_disjoint_targets,
    manifest_path,
)
from caudal.sources.schemas import BRANCHES, CUSTOMERS, KPIS, LOANS, TRANSACTIONS
from caudal.sources.tables import read_table
from tests.support import (
    NAN,
    collect_dicts,
    read_input_rows,
    table,
    collect_tuples,
    write_tables,
)


def is_missing(value) -> bool:
    return value is None or value != value


def expect_lowercased(column: str):
    return lambda was, now: now[column] == (was[column] and was[column].lower())


def expect_values(**values):
    return lambda was, now: all(
        now[column] == value for column, value in values.items()
    )


def is_amount_negated(was: dict, now: dict) -> bool:
    return (
        is_missing(now["amount"])
        if is_missing(was["amount"])
        else now["amount"] == -abs(was["amount"])
    )


def inflated(was: dict, now: dict) -> bool:
    principal = was["original_amount"]
    balance = now["outstanding_balance"]
    return (
        balance is None
        if is_missing(principal)
        else 1.25 * principal <= balance <= 1.8 * principal
    )


def matures_early(was: dict, now: dict) -> bool:
    return now["maturity_date"] == (
        was["disbursement_date"] and was["disbursement_date"] - timedelta(days=180)
    )


# Defect number -> (affected row count, columns it may modify, predicate on the row before and after injection).
EXPECTED = {
    1: (10, ["country_code"], expect_values(country_code=None)),
    2: (6, ["acquisition_date"], expect_values(acquisition_date=date(2027, 3, 15))),
    3: (5, ["customer_id"], None),
    4: (15, ["segment"], expect_lowercased("segment")),
    5: (18, ["credit_score"], lambda was, now: now["credit_score"] in (150, 950)),
    6: (8, ["country_code"], expect_values(country_code=None)),
    7: (3, ["branch_id"], None),
    8: (10, ["branch_type"], expect_lowercased("branch_type")),
    9: (150, ["amount", "status"], expect_values(amount=0, status="Aprobada")),
    10: (30, ["transaction_date"], expect_values(transaction_date=None)),
    11: (
        60,
        ["customer_id"],
        lambda was, now: now["customer_id"].startswith("BANK-XX-CLI-9000"),
    ),
    12: (
        25,
        ["amount"],
        lambda was, now: now["defects"].startswith("9") or is_amount_negated(was, now),
    ),
    13: (8, ["days_past_due"], lambda was, now: -29 <= now["days_past_due"] <= -1),
    14: (4, ["maturity_date"], matures_early),
    15: (10, ["outstanding_balance"], inflated),
    16: (5, ["interest_rate"], expect_values(interest_rate=None)),
    17: (
        12,
        ["dpd_bucket"],
        lambda was, now: now["dpd_bucket"]
        in set(bank.DPD_BUCKETS) - {was["dpd_bucket"]},
    ),
    18: (8, ["npl_ratio"], lambda was, now: 1.5 <= now["npl_ratio"] <= 3),
    19: (5, ["total_portfolio"], expect_values(total_portfolio=0)),
    20: (3, ["yoy_portfolio_growth"], expect_values(yoy_portfolio_growth=999.99)),
    21: (6, ["country_code"], expect_values(country_code="DESCONOCIDO")),
}


@pytest.mark.parametrize(
    ("job", "name", "numbers"),
    [
        (jobs.plant_customer_defects, CUSTOMERS, range(1, 6)),
        (jobs.plant_branch_defects, BRANCHES, range(6, 9)),
        (jobs.plant_transaction_defects, TRANSACTIONS, range(9, 13)),
        (jobs.plant_loan_defects, LOANS, range(13, 18)),
        (jobs.plant_kpi_defects, KPIS, range(18, 22)),
    ],
)
def test_standard_defects(spark, awkward, tmp_path, job, name, numbers):
    original_rows = {row["row_id"]: row for row in read_input_rows(awkward, name)}
    corrupted_df = job(spark, awkward, str(tmp_path))
    assert corrupted_df.dtypes == [
        *read_table(spark, awkward, name).dtypes,
        ("defects", "string"),
    ]
    result_rows, injections = collect_dicts(corrupted_df), []
    assert sorted(row["row_id"] for row in result_rows) == sorted(original_rows)

    for now in result_rows:
        was, applied_defects = original_rows[now["row_id"]], [
            int(defect_no) for defect_no in now["defects"].split(",") if defect_no
        ]
        assert applied_defects == sorted(applied_defects)
        injections += [(defect_no, now["row_id"]) for defect_no in applied_defects]
        allowed_columns = {
            column for defect_no in applied_defects for column in EXPECTED[defect_no][1]
        }
        assert {
            column for column in was if repr(was[column]) != repr(now[column])
        } <= allowed_columns
        for _, (column, *_), predicate in map(EXPECTED.get, applied_defects):
            is_duplicate = now[column] in [
                other[column] for other in original_rows.values() if other is not was
            ]
            assert predicate(was, now) if predicate else is_duplicate
    assert Counter(defect_no for defect_no, _ in injections) == {
        defect_no: EXPECTED[defect_no][0] for defect_no in numbers
    }
    assert collect_tuples(
        spark.read.parquet(manifest_path(str(tmp_path), name)), "defect_no", "row_id"
    ) == sorted(injections)


def inject_test_defects(df, defects, seed=42):
    return apply_defects(df, defects, sample_targets(df, defects, seed), seed)


def test_variants_and_orphan_ids_are_assigned_in_exact_counts(spark):
    customers_df = inject_test_defects(
        table(spark, CUSTOMERS, [{}] * 12), standard_defects(CUSTOMERS)
    )
    assert Counter(collect_tuples(customers_df, "credit_score")) == {
        (150,): 9,
        (950,): 3,
    }
    transactions_df = inject_test_defects(
        table(spark, TRANSACTIONS, [{}] * 60), standard_defects(TRANSACTIONS)
    )
    assert collect_tuples(transactions_df, "customer_id") == [
        (f"BANK-XX-CLI-{900_000 + i}",) for i in range(60)
    ]


def test_placeholder_injection_skips_null_and_nan(spark):
    kpis_df = table(
        spark,
        KPIS,
        [{"yoy_portfolio_growth": growth} for growth in (None, NAN, 0.1, NAN)],
    )
    assert collect_tuples(
        inject_test_defects(kpis_df, standard_defects(KPIS)).filter(
            col("defects").contains("20")
        ),
        "row_id",
    ) == [(3,)]


@pytest.mark.parametrize(
    ("ids", "donated"), [([], []), (["a"], ["a"]), (["a", "b"], ["b", "a"])]
)
def test_duplicate_key_is_copied_from_another_row_when_available(spark, ids, donated):
    branches_df = table(
        spark, BRANCHES, [{"branch_id": branch_id} for branch_id in ids]
    )
    for seed in (1, 2, 3):
        corrupted_df = inject_test_defects(
            branches_df, {7: inject_duplicate_keys(3, "branch_id")}, seed
        )
        assert collect_tuples(corrupted_df, "row_id", "branch_id") == list(
            enumerate(donated, start=1)
        )


def test_injection_depends_on_seed_not_partitioning(spark, small):
    customers_df = read_table(spark, small, CUSTOMERS)
    defects = standard_defects(CUSTOMERS)
    baseline = collect_tuples(inject_test_defects(customers_df, defects))
    assert (
        collect_tuples(inject_test_defects(customers_df.repartition(5), defects))
        == baseline
    )
    assert (
        collect_tuples(inject_test_defects(customers_df, defects, seed=7)) != baseline
    )


def test_recall_job_stops_injecting_when_valid_rows_are_exhausted(spark, tmp_path):
    valid_row = {
        "transaction_id": "T",
        "customer_id": "BANK-XX-CLI-900000",
        "transaction_date": bank.AS_OF_DATE,
        "amount": 5.0,
    }
    transactions = [valid_row] * 190 + [
        valid_row | {"amount": -1.0},
        valid_row | {"amount": NAN},
    ]
    customers = [{"customer_id": valid_row["customer_id"]}]
    data_dir = write_tables(
        tmp_path, fact_transacciones=transactions, dim_clientes=customers
    )
    assert collect_tuples(jobs.defect_detection_recall(spark, data_dir, seed=3)) == [
        ("approved_zero", 0, 150, 150, 150),
        ("missing_date", 0, 30, 30, 30),
        ("negative_amount", 1, 0, 0, 1),
        ("unknown_customer", 0, 10, 10, 10),
    ]


def test_defect_drill_detects_every_injected_row(spark, small):
    rows = collect_tuples(
        jobs.bank_defect_drill(spark, small, seed=7).drop("table_name")
    )
    expected_counts = [
        10,
        6,
        5,
        15,
        18,
        8,
        3,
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
    assert [row[2] for row in rows] == expected_counts
    for rule_no, before, injected, detected, collateral, after in rows:
        assert (detected, collateral, after) == (
            injected,
            injected * (rule_no in (3, 7)),
            before + injected + collateral,
        )


def test_row_without_donor_remains_available_for_next_defect(spark):
    branches_df = spark.range(11).selectExpr("id AS row_id", "string(id) AS branch_id")
    targets = collect_dicts(
        sample_disjoint_targets(branches_df, standard_defects("dim_sucursales"), seed=1)
    )
    assert sorted(target["defect_no"] for target in targets) == [*[6] * 8, 7, 8]
    assert (
        len(
            {str(target["row_id"]) for target in targets}
            | {target["donated"] for target in targets if target["donated"]}
        )
        == 11
    )

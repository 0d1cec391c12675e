"""Tests that query the published risk measures through Spark SQL."""

from datetime import date

from caudal import jobs
from caudal.plans.risk.measures import publish_measures
from caudal.plans.risk.metrics import compute_risk_metrics
from caudal.sources.schemas import LOANS
from caudal.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_tuples,
    write_tables,
)

MEASURES = "loans, balance, npl_ratio, mora_ratio"


def make_loans(*loans: tuple) -> list[dict]:
    return [
        {
            "outstanding_balance": balance,
            "days_past_due": days_past_due,
            "disbursement_date": date(year, 1, 1),
        }
        for balance, days_past_due, year in loans
    ]


def make_analyst_session(spark, schema: str):
    """Create a separate session that shares only the catalog, simulating another user."""
    session = spark.newSession()
    session.sql(f"USE {schema}")
    return session


def test_sql_measures_match_dataframe_metrics_for_requested_dimensions(
    spark, awkward, tmp_path
):
    publish_measures(spark, awkward, "any_dimensions", str(tmp_path))
    result_df = make_analyst_session(spark, "any_dimensions").sql(
        f"SELECT country_code, product_type, {MEASURES} FROM risk_measures(array('product_type', 'country_code'))"
    )
    assert_same_rows(
        result_df,
        compute_risk_metrics(
            read_table(spark, awkward, LOANS), ["country_code", "product_type"]
        ),
    )
    assert "NestedLoop" not in get_executed_plan(
        result_df
    ) and "relationship_manager:" not in get_executed_plan(result_df)


def test_measures_reflect_reloaded_loans_and_republished_thresholds(spark, tmp_path):
    input_path = tmp_path / "it's the `book`"
    out_dir = str(tmp_path / "out")
    data_dir = write_tables(
        input_path, fact_cartera_creditos=make_loans((1000, 0, 2022))
    )
    jobs.publish_risk_measures(spark, data_dir, out_dir, schema="reloaded")
    session = make_analyst_session(spark, "reloaded")
    totals_query = f"SELECT {MEASURES} FROM risk_measures()"
    assert collect_tuples(session.sql(totals_query)) == [(1, 1000, 0, 0)]

    loans = make_loans(
        (1000, 0, 2022),
        (500, 30, 2023),
        (300, 31, 2023),
        (100, 90, 2024),
        (100, 91, 2024),
        (7, -1, 2024),
    )
    write_tables(input_path, fact_cartera_creditos=loans)
    assert collect_tuples(session.sql(totals_query)) == [(5, 2000, 0.05, 0.25)]
    assert collect_tuples(
        session.sql(
            "SELECT npl_ratio FROM risk_measures(only_vintage => array('2024'))"
        )
    ) == [(0.5,)]
    ad_hoc_query = "SELECT reloaded.mora_ratio(sum(mora_balance), sum(balance)) FROM reloaded.loan_facts WHERE vintage > 2022"
    assert collect_tuples(spark.sql(ad_hoc_query)) == [(0.5,)]

    republished_df = jobs.publish_risk_measures(
        spark, data_dir, out_dir, schema="reloaded", npl_days=60, question=totals_query
    )
    assert (
        collect_tuples(republished_df)
        == collect_tuples(session.sql(totals_query))
        == [(5, 2000, 0.1, 0.25)]
    )
    assert spark.catalog.currentDatabase() == "default"

"""The regulatory data quality scorecard and its supporting row-level evidence."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from caudal import bank
from caudal.functions.values import any_of
from caudal.operators.combine import union_by_name
from caudal.plans.quality.rulebook import regulatory_rules
from caudal.plans.quality.rules import (
    Rules,
    failed_rule_names,
    pass_rate,
    with_helper_columns,
)
from caudal.plans.views import get_country_codes
from caudal.sources.schemas import COUNTRIES, CUSTOMERS
from caudal.sources.storage import resolve_output_folder, replace_table
from caudal.sources.tables import read_bank_tables, read_table


def find_failing_rows(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Rules]
) -> DataFrame:
    """Return ``rule_no``, ``table_name`` and ``row_id`` for each failure, evaluating a table's rules in one pass."""

    def find_table_failures(table: str) -> DataFrame:
        any_fails = any_of(rule.fails for rule in rules[table].values())
        return (
            with_helper_columns(tables[table], rules[table])
            .filter(any_fails)
            .select(
                explode(failed_rule_names(rules[table])).alias("rule_no"),
                lit(table).alias("table_name"),
                "row_id",
            )
        )

    return union_by_name(map(find_table_failures, rules))


def build_scorecard(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Rules], evidence: DataFrame
) -> DataFrame:
    """Build one row per rule. Failure counts are derived from ``evidence`` to keep the two consistent."""
    row_counts = union_by_name(
        tables[table]
        .agg(count("*").alias("rows_checked"))
        .select(
            explode(lit(list(table_rules))).alias("rule_no"),
            lit(table).alias("table_name"),
            "rows_checked",
        )
        for table, table_rules in rules.items()
    )
    failure_counts = evidence.groupBy("rule_no", "table_name").agg(
        count("*").alias("rows_failed")
    )
    return (
        row_counts.join(failure_counts, ["rule_no", "table_name"], "left")
        .fillna({"rows_failed": 0})
        .select("*", pass_rate())
    )


def quality_scorecard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = bank.AS_OF_DATE,
) -> DataFrame:
    """Score the five bank tables against all 21 rules, and store the failing rows as evidence."""
    folder = resolve_output_folder(spark, out_dir)
    tables = read_bank_tables(spark, data_dir)
    rules = regulatory_rules(
        tables[CUSTOMERS],
        get_country_codes(read_table(spark, data_dir, COUNTRIES)),
        as_of,
    )
    evidence = replace_table(
        find_failing_rows(tables, rules), f"{folder}/quality_evidence"
    )
    return replace_table(
        build_scorecard(tables, rules, evidence), f"{folder}/quality_scorecard"
    )

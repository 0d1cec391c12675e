"""Fault injection test for all 21 quality rules: corrupt valid rows, validate the full tables, and compare by row."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, create_map, explode, lit

from caudal import bank
from caudal.functions.draws import DEFAULT_SEED
from caudal.functions.labels import business_key
from caudal.operators.combine import lookup, union_by_name
from caudal.plans.defects.catalogue import standard_defects
from caudal.plans.defects.injectors import Defect
from caudal.plans.defects.planting import (
    apply_defects,
    sample_disjoint_targets,
    manifest_path,
)
from caudal.plans.quality.rulebook import regulatory_rules
from caudal.plans.quality.rules import Rules
from caudal.plans.quality.scorecard import find_failing_rows
from caudal.plans.views import get_country_codes
from caudal.session import map_concurrently
from caudal.sources.schemas import COUNTRIES, CUSTOMERS
from caudal.sources.storage import materialize, resolve_output_folder, replace_table
from caudal.sources.tables import read_bank_tables, read_table, table_path


def _detectable_defects(
    table_name: str, max_customer_id: str, country_codes: Sequence[str]
) -> dict[int, Defect]:
    """Return the standard defects, adjusted so that edge-case rows, such as those with an amount of 0, also fail.

    Appending a suffix to the maximum id or code gives a value that sorts after all others, so it cannot already exist.
    """
    overrides = {
        11: lambda ctx: {"customer_id": business_key(max_customer_id, ctx.draw_no)},
        12: lambda ctx: {"amount": -F.abs("amount") - 1},
        15: lambda ctx: {
            "original_amount": lit(1_000.0),
            "outstanding_balance": lit(1_500.0),
        },
        19: lambda ctx: {
            "total_portfolio": lit(0.0),
            "new_disbursements": F.abs("new_disbursements") + 1,
        },
        21: lambda ctx: {"country_code": lit(f"{max(country_codes, default='')}?")},
    }
    return {
        defect_no: replace(
            defect, change=overrides.get(defect_no, defect.change), eligible=None
        )
        for defect_no, defect in standard_defects(table_name).items()
    }


def compare_findings(
    rules: Mapping[str, Rules],
    before_df: DataFrame,
    injected_df: DataFrame,
    after_df: DataFrame,
) -> DataFrame:
    """Compare, per rule, the rows that fail after injection with those that failed before and those injected."""
    sources = {"before": before_df, "planted": injected_df, "after": after_df}
    tagged_df = union_by_name(
        df.select("rule_no", "row_id", lit(name).alias("list"))
        for name, df in sources.items()
    )
    flags_df = tagged_df.groupBy("rule_no", "row_id").agg(
        *[bool_or(col("list") == name).alias(name) for name in sources]
    )
    failed_before, is_injected, failed_after = map(col, sources)
    counts_df = flags_df.groupBy("rule_no").agg(
        count_if(failed_before).alias("failing_before"),
        count_if(is_injected).alias("planted"),
        count_if(is_injected & failed_after).alias("detected"),
        count_if(failed_after & ~is_injected & ~failed_before).alias("collateral"),
        count_if(failed_after).alias("failing_after"),
    )
    map_entries = [
        lit(item)
        for table_name, table_rules in rules.items()
        for rule_no in table_rules
        for item in (rule_no, table_name)
    ]
    rules_df = before_df.sparkSession.range(1).select(
        explode(create_map(*map_entries)).alias("rule_no", "table_name")
    )
    return lookup(rules_df, counts_df, ["rule_no"]).fillna(0)


def bank_defect_drill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Test all 21 rules by injecting defects into copies of the five tables and comparing failures with the manifest.

    Only valid rows, which pass every rule and have no nulls, are targeted. No row is used twice, and each corrupted
    row violates exactly one rule. A duplicated id also fails on its donor row, which is the only expected
    ``collateral``.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/defect_drill"
    tables = read_bank_tables(spark, data_dir)
    country_codes = get_country_codes(read_table(spark, data_dir, COUNTRIES))
    rules = regulatory_rules(tables[CUSTOMERS], country_codes, bank.AS_OF_DATE)
    max_customer_id = tables[CUSTOMERS].agg(F.max("customer_id")).first()[0] or ""
    before_df = materialize(find_failing_rows(tables, rules))

    def corrupt_table(table_name: str) -> DataFrame:
        defects = _detectable_defects(table_name, max_customer_id, country_codes)
        failing_df = before_df.filter(col("table_name") == table_name).select("row_id")
        valid_df = lookup(
            tables[table_name].dropna(), failing_df, ["row_id"], "left_anti"
        )
        manifest_df = replace_table(
            sample_disjoint_targets(valid_df, defects, seed),
            manifest_path(folder, table_name),
        )
        replace_table(
            apply_defects(tables[table_name], defects, manifest_df, seed).drop(
                "defects"
            ),
            table_path(folder, table_name),
        )
        return manifest_df.withColumnRenamed("defect_no", "rule_no")

    injected_df = union_by_name(map_concurrently(spark, corrupt_table, tables))
    return compare_findings(
        rules,
        before_df,
        injected_df,
        find_failing_rows(read_bank_tables(spark, folder), rules),
    )

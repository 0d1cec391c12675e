"""Measure the recall of the transaction quality rules using fault injection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, find_in_set, lit

from caudal.functions.draws import DEFAULT_SEED
from caudal.functions.labels import business_key
from caudal.functions.values import is_positive
from caudal.operators.combine import lookup
from caudal.plans.defects.catalogue import standard_defects
from caudal.plans.defects.injectors import inject_orphan_keys
from caudal.plans.defects.planting import (
    apply_defects,
    sample_disjoint_targets,
    manifest_path,
)
from caudal.plans.quality.rulebook import transaction_rules
from caudal.plans.quality.rules import (
    count_per_rule,
    with_helper_columns,
    with_failure_reasons,
)
from caudal.sources.schemas import CUSTOMERS, TRANSACTIONS
from caudal.sources.storage import resolve_output_folder, replace_table
from caudal.sources.tables import read_tables

DEFECT_BY_RULE = {
    "approved_zero": 9,
    "missing_date": 10,
    "unknown_customer": 11,
    "negative_amount": 12,
}


def measure_detection_recall(
    transactions_df: DataFrame, customers_df: DataFrame, seed: int, path: str
) -> DataFrame:
    """Count, per rule, the failures before injection, the defects injected and detected, and the failures after.

    Only valid rows are corrupted, each at most once and so that it violates exactly one rule. The manifest is
    written to ``path`` and is only compared with the rows after the rules have been evaluated.
    """
    rules = transaction_rules(customers_df)
    defects = standard_defects(TRANSACTIONS)
    # Appending a suffix to the maximum id gives a value that sorts after all ids, so it cannot already exist.
    max_customer_id = customers_df.agg(F.max("customer_id")).first()[0] or ""
    orphan_defect_no = DEFECT_BY_RULE["unknown_customer"]
    defects[orphan_defect_no] = inject_orphan_keys(
        defects[orphan_defect_no].rows,
        "customer_id",
        lambda n: business_key(max_customer_id, n),
    )

    valid_df = with_failure_reasons(
        transactions_df.filter(is_positive("amount")), rules
    ).filter(col("reasons") == "")
    manifest_df = replace_table(sample_disjoint_targets(valid_df, defects, seed), path)
    checked_df = with_failure_reasons(
        apply_defects(transactions_df, defects, manifest_df, seed).drop("defects"),
        rules,
    )

    def build_outcome_conditions(rule_name: str) -> dict:
        is_flagged = find_in_set(lit(rule_name), "reasons") > 0
        is_injected = col("defect_no") == DEFECT_BY_RULE[rule_name]
        return {
            "planted": is_injected,
            "detected": is_injected & is_flagged,
            "failing_after": is_flagged,
        }

    labeled_df = lookup(
        checked_df, manifest_df.select("row_id", "defect_no"), ["row_id"]
    )
    baseline_conditions = {
        name: {"failing_before": rule.fails} for name, rule in rules.items()
    }
    return count_per_rule(
        with_helper_columns(transactions_df, rules), baseline_conditions
    ).join(
        count_per_rule(
            labeled_df, {name: build_outcome_conditions(name) for name in rules}
        ),
        "rule",
    )


def defect_detection_recall(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Test the transaction rules by injecting defects into valid rows and comparing failures with the manifest."""
    transactions_df, customers_df = read_tables(
        spark, data_dir, TRANSACTIONS, CUSTOMERS
    )
    path = manifest_path(
        f"{resolve_output_folder(spark, out_dir)}/detection_recall", TRANSACTIONS
    )
    return measure_detection_recall(transactions_df, customers_df, seed, path)

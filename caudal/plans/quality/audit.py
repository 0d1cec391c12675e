"""Audit reports: the data quality history of nightly loads and a reproducible transaction sample."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lag

from caudal.functions.draws import DEFAULT_SEED
from caudal.operators.sampling import exact_sample
from caudal.plans.quality.rulebook import transaction_rules
from caudal.plans.quality.rules import summarize_rule_results
from caudal.plans.views import is_approved
from caudal.session import get_parallelism
from caudal.sources.schemas import CUSTOMERS, TRANSACTIONS
from caudal.sources.storage import resolve_output_folder, replace_partitions
from caudal.sources.tables import read_table, read_tables


def build_load_scorecards(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a scorecard for each nightly load, using its ``load_date`` as the ``run_date``."""
    loads = transactions.withColumnRenamed("load_date", "run_date")
    return summarize_rule_results(loads, transaction_rules(customers), by=["run_date"])


def with_run_deltas(history: DataFrame) -> DataFrame:
    """Add each rule's ``previous_run`` and the change in failure count since that run."""
    rule_window = Window.partitionBy("rule").orderBy("run_date")
    return history.select(
        "*",
        lag("run_date").over(rule_window).alias("previous_run"),
        (col("rows_failed") - lag("rows_failed").over(rule_window)).alias(
            "failed_change"
        ),
    )


def quality_audit_trail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: date | None = None,
    through: date | None = None,
) -> DataFrame:
    """Record a scorecard for every nightly load and report each rule's change since the previous run.

    ``since`` and ``through`` select the loads to record. Each load is one partition of the history table and is
    overwritten on rerun. The report covers the full stored history.
    """
    transactions, customers = read_tables(spark, data_dir, TRANSACTIONS, CUSTOMERS)
    if since:
        transactions = transactions.filter(col("load_date") >= since)
    if through:
        transactions = transactions.filter(col("load_date") <= through)
    scorecards = build_load_scorecards(transactions, customers).repartition(
        get_parallelism(spark), "run_date"
    )
    history = replace_partitions(
        scorecards,
        f"{resolve_output_folder(spark, out_dir)}/quality_history",
        ["run_date"],
    )
    return with_run_deltas(history)


def sample_exact(
    spark: SparkSession, data_dir: str, *, size: int = 150, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible audit sample of approved transactions and include the population size."""
    approved_df = read_table(spark, data_dir, TRANSACTIONS).filter(is_approved())
    columns = ["row_id", "transaction_id", "customer_id", "transaction_date", "amount"]
    population_size = approved_df.agg(count("*")).scalar().alias("population")
    return exact_sample(approved_df.select(*columns), size, seed, "audit").select(
        "draw_no", *columns, population_size
    )

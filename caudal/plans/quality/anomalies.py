"""Detect anomalies the numbered rules don't cover: duplicate charges, oversized amounts and abnormal nightly loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, sqrt, when

from caudal.functions.money import to_cents
from caudal.functions.values import null_to_false, is_positive, nan_to_null
from caudal.operators.combine import union_by_name
from caudal.operators.versions import with_duplicate_stats
from caudal.plans.quality.audit import build_load_scorecards
from caudal.plans.views import current_transactions, is_approved
from caudal.sources.schemas import CUSTOMERS, LOAN_CHANGES, LOANS, TRANSACTIONS
from caudal.sources.tables import read_table, read_tables

DUPLICATE_CHARGE_KEY = ["customer_id", "transaction_date", "amount"]
DESCRIPTIVE_COLUMNS = [
    "branch_id",
    "transaction_type",
    "channel",
    "product",
    "currency",
]
AMOUNT_COLUMNS = {
    TRANSACTIONS: ["amount"],
    LOANS: ["original_amount", "outstanding_balance", "monthly_payment"],
    LOAN_CHANGES: ["original_amount", "outstanding_balance", "monthly_payment"],
}


def find_duplicate_charges(transactions: DataFrame) -> DataFrame:
    """Return approved transactions that duplicate one with a lower transaction ID.

    Customer, date and amount must be non-null. The descriptive columns are compared with null-safe equality.
    """
    # Filter explicitly: Spark would infer this filter on only one side of the join, preventing shuffle reuse.
    non_null_id_df = transactions.filter(col("transaction_id").isNotNull())
    charges = current_transactions(non_null_id_df).filter(
        is_approved() & is_positive("amount")
    )
    keyed_df = charges.withColumn("description", array(*DESCRIPTIVE_COLUMNS))
    stats_df = with_duplicate_stats(
        keyed_df,
        [*DUPLICATE_CHARGE_KEY, "description"],
        "copies",
        order="transaction_id",
    )
    return stats_df.filter(col("transaction_id") > col("copies.first")).select(
        "transaction_id",
        col("copies.first").alias("first_transaction_id"),
        "customer_id",
        "transaction_date",
        "amount",
        col("copies.count").alias("charges"),
    )


def detect_anomalous_runs(
    scorecards: DataFrame, history_runs: int, deviations: float, fewest_failures: int
) -> DataFrame:
    """Compare each run's failure count with the count expected from the rule's trailing failure rate.

    ``excess`` is the binomial z-score. The rate is smoothed with a pseudocount of 0.5, so a history with
    no failures still yields a nonzero expected count.
    """
    trailing_window = (
        Window.partitionBy("rule").orderBy("run_date").rowsBetween(-history_runs, -1)
    )
    baseline_rate = (F.sum("rows_failed").over(trailing_window) + 0.5) / (
        F.sum("rows_checked").over(trailing_window) + 1
    )
    expected = col("rows_checked") * col("usual_rate")
    z_score = (col("rows_failed") - expected) / sqrt(expected * (1 - col("usual_rate")))
    return scorecards.withColumn("usual_rate", baseline_rate).select(
        "run_date",
        "rule",
        "rows_checked",
        "rows_failed",
        expected.alias("expected_failures"),
        z_score.alias("excess"),
        null_to_false(
            (z_score > deviations) & (col("rows_failed") >= fewest_failures)
        ).alias("anomalous"),
    )


def check_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate charges with different transaction IDs, which key uniqueness checks cannot detect."""
    return find_duplicate_charges(read_table(spark, data_dir, TRANSACTIONS))


def check_oversized_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the amounts too large to convert to cents. Exact totals treat these as null."""

    def unpivot_amounts(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        unpivoted_df = df.unpivot(
            col(df.columns[0]).alias("row_id"),
            AMOUNT_COLUMNS[table],
            "column_name",
            "observed",
        )
        return unpivoted_df.select(lit(table).alias("table_name"), "*")

    amount = nan_to_null("observed")
    is_oversized = amount.isNotNull() & to_cents(amount).isNull()
    return (
        union_by_name(map(unpivot_amounts, AMOUNT_COLUMNS))
        .groupBy("table_name", "column_name")
        .agg(
            F.max(F.abs(amount)).alias("largest"),
            count_if(is_oversized).alias("oversized"),
            F.min(when(is_oversized, col("row_id"))).alias("first_row_id"),
        )
    )


def load_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    history_runs: int = 28,
    deviations: float = 5.0,
    fewest_failures: int = 5
) -> DataFrame:
    """Flag nightly loads whose failure rate for a rule is significantly higher than in preceding loads."""
    scorecards = build_load_scorecards(
        *read_tables(spark, data_dir, TRANSACTIONS, CUSTOMERS)
    )
    return detect_anomalous_runs(scorecards, history_runs, deviations, fewest_failures)

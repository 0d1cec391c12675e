"""Customer-level reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from caudal.functions.credit import has_valid_dpd
from caudal.functions.values import is_positive, nan_to_null, sum_columns
from caudal.operators.combine import union_by_name
from caudal.operators.sampling import first_keys
from caudal.plans.views import current_transactions, customer_master, is_approved
from caudal.sources.schemas import CUSTOMERS, LOANS, TRANSACTIONS
from caudal.sources.tables import read_table, read_tables


def _aggregate_activity(transactions: DataFrame) -> DataFrame:
    by_channel = (
        current_transactions(transactions)
        .filter(is_approved())
        .groupBy("customer_id", "channel")
        .agg(
            F.count("*").alias("transactions"),
            F.sum(when(is_positive("amount"), col("amount"))).alias("approved_amount"),
            F.max("transaction_date").alias("last_transaction"),
        )
    )
    frequency_sort_key = when(
        col("channel").isNotNull(), struct(-col("transactions"), "channel")
    )
    return by_channel.groupBy("customer_id").agg(
        *sum_columns("transactions", "approved_amount"),
        F.max("last_transaction").alias("last_transaction"),
        F.min(frequency_sort_key)["channel"].alias("main_channel"),
    )


def build_customer_overview(
    customers: DataFrame, transactions: DataFrame, loans: DataFrame
) -> DataFrame:
    """Return each customer's profile, approved activity and credit position.

    Each fact table is aggregated to one row per customer before the join, which prevents fan-out and lets
    all three inputs reuse their existing partitioning.
    """
    loan_summary = loans.groupBy("customer_id").agg(
        F.count("*").alias("loans"),
        F.sum(nan_to_null("outstanding_balance")).alias("balance"),
        F.max(when(has_valid_dpd(), col("days_past_due"))).alias("worst_days_past_due"),
    )
    return (
        customer_master(customers, "segment", "country_code", "kyc_status")
        .join(_aggregate_activity(transactions), "customer_id", "left")
        .join(loan_summary, "customer_id", "left")
        .fillna(0, ["transactions", "approved_amount", "loans", "balance"])
    )


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with profile, activity and credit position, for relationship managers."""
    return build_customer_overview(
        *read_tables(spark, data_dir, CUSTOMERS, TRANSACTIONS, LOANS)
    )


def first_distinct_keys(
    spark: SparkSession, data_dir: str, *, count: int = 600
) -> DataFrame:
    """Return the first distinct customer ids, in order of appearance, from the customer and transaction tables."""
    return union_by_name(
        first_keys(read_table(spark, data_dir, table), "customer_id", count).select(
            lit(table).alias("table_name"), "place", "customer_id", "first_row_id"
        )
        for table in (CUSTOMERS, TRANSACTIONS)
    )

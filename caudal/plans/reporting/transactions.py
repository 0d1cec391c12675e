"""Row-level transaction enrichment and sequence numbering. Re-sent rows are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, when

from caudal import bank
from caudal.functions.labels import business_key, zero_pad
from caudal.functions.values import null_to_false
from caudal.operators.combine import lookup
from caudal.operators.numbering import with_row_number
from caudal.plans.views import branch_master, with_customer_columns
from caudal.sources.schemas import BRANCHES, CUSTOMERS, TRANSACTIONS
from caudal.sources.tables import read_table, read_tables


def enrich_transactions(
    transactions: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Join each transaction to the first matching customer and branch record, preserving row count and amounts.

    A missing country defaults to the home country, and an unmatched customer gets the default risk profile.
    """
    match_flag = lit(True)
    branch_dim = branch_master(
        branches, match_flag.alias("branch_found"), "branch_type", "region"
    )
    customer_columns = [
        match_flag.alias("customer_found"),
        "segment",
        "country_code",
        "risk_profile",
    ]
    joined = lookup(
        with_customer_columns(transactions, customers, *customer_columns),
        branch_dim,
        ["branch_id"],
    )
    return joined.select(
        "row_id",
        "transaction_id",
        "amount",
        null_to_false(col("customer_found")).alias("customer_found"),
        "segment",
        coalesce("country_code", lit(bank.HOME_COUNTRY)).alias("country_code"),
        when(col("customer_found"), col("risk_profile"))
        .otherwise(bank.DEFAULT_RISK_PROFILE)
        .alias("risk_profile"),
        null_to_false(col("branch_found")).alias("branch_found"),
        "branch_type",
        "region",
    )


def with_sequence_numbers(transactions: DataFrame) -> DataFrame:
    """Assign global and per-customer row numbers, ordered by date with nulls last."""
    projected = transactions.select("row_id", "customer_id", "transaction_date")
    with_global_no = with_row_number(
        projected, "global_no", [asc_nulls_last("transaction_date"), "row_id"]
    )
    numbered = with_row_number(
        with_global_no.drop("transaction_date"),
        "customer_no",
        ["global_no"],
        by=["customer_id"],
    )
    new_key = business_key("TX", zero_pad("global_no", 8))
    return numbered.select(
        "row_id", "global_no", "customer_no", new_key.alias("new_key")
    )


def first_match_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every transaction with its customer and branch, without fan-out from duplicate join keys."""
    return enrich_transactions(
        *read_tables(spark, data_dir, TRANSACTIONS, CUSTOMERS, BRANCHES)
    )


def dense_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all transactions without gaps, globally and per customer, and derive a key from the global number."""
    return with_sequence_numbers(read_table(spark, data_dir, TRANSACTIONS))

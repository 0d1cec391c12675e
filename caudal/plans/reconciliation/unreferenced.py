"""Second reconciliation pass: match ledger entries without a transaction id by customer, amount and date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_date, when, zeroifnull

from caudal.functions.money import decimal_cents, to_cents
from caudal.operators.combine import lookup, union_by_name
from caudal.operators.versions import latest_per_key
from caudal.plans.views import is_approved, deduplicate_ledger
from caudal.sources.schemas import LEDGER, TRANSACTIONS
from caudal.sources.tables import read_tables

MAX_POSTING_LAG_DAYS = 3
_MATCH_KEY = ["customer_id", "cents", "day"]


def find_unposted_transactions(transactions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the currently approved transactions whose id does not appear in the ledger.

    A posting is ranked as the latest version of its transaction, so a single shuffle both deduplicates
    the transactions and removes the posted ones.
    """
    postings = ledger.filter(col("transaction_id").isNotNull()).select(
        "transaction_id", lit(True).alias("posted")
    )
    latest = latest_per_key(
        union_by_name([transactions, postings]),
        ["transaction_id"],
        ["posted", "row_id"],
    )
    return latest.filter(is_approved()).drop("posted")


def match_unreferenced(
    transactions: DataFrame, ledger: DataFrame, most_days: int = MAX_POSTING_LAG_DAYS
) -> DataFrame:
    """Count the ``candidates`` for each entry without a transaction id, and assign the id if the match is one-to-one.

    Candidate pairs are never generated, because a high-volume customer can repeat the same amount many times.
    Instead, both sides are counted per customer, amount and day, and range windows over the days count the
    candidates in each direction.
    """
    entries = deduplicate_ledger(
        ledger.filter(col("transaction_id").isNull()),
        "customer_id",
        decimal_cents("amount").alias("cents"),
        unix_date("value_date").alias("day"),
    )
    unposted = find_unposted_transactions(transactions, ledger).select(
        "transaction_id",
        "customer_id",
        to_cents("amount").alias("cents"),
        unix_date("transaction_date").alias("day"),
    )
    daily_counts = (
        union_by_name([entries, unposted])
        .groupBy(*_MATCH_KEY)
        .agg(
            count("entry_id").alias("entries"),
            count("transaction_id").alias("unposted"),
            F.min("transaction_id").alias("transaction_id"),
        )
    )

    day_window = Window.partitionBy("customer_id", "cents").orderBy("day")
    lookahead = day_window.rangeBetween(0, most_days)
    lookback = day_window.rangeBetween(-most_days, 0)
    single_match_id = when(F.sum("entries").over(lookahead) == 1, col("transaction_id"))
    candidates_by_key = daily_counts.withColumn("sole_fit", single_match_id).select(
        *_MATCH_KEY,
        F.sum("unposted").over(lookback).alias("candidates"),
        F.max("sole_fit").over(lookback).alias("sole_fit"),
    )

    candidate_count = zeroifnull("candidates")
    matched_id = when(candidate_count == 1, col("sole_fit"))
    outcome = (
        when(candidate_count == 0, "unmatched")
        .when(matched_id.isNotNull(), "matched")
        .otherwise("ambiguous")
    )
    return lookup(entries, candidates_by_key, _MATCH_KEY).select(
        "entry_id",
        candidate_count.alias("candidates"),
        outcome.alias("outcome"),
        matched_id.alias("transaction_id"),
    )


def reconcile_unreferenced(
    spark: SparkSession, data_dir: str, *, most_days: int = MAX_POSTING_LAG_DAYS
) -> DataFrame:
    """Match ledger entries without a transaction id to unposted transactions."""
    return match_unreferenced(
        *read_tables(spark, data_dir, TRANSACTIONS, LEDGER), most_days
    )

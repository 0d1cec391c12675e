"""Synthetic transactions.

All steps that need a shuffle, including contiguous ID assignment, run at the customer grain. Each customer
is then exploded into hundreds of transactions in a single pass, with no further shuffle.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    size,
    substr,
    xxhash64,
)

from caudal import bank
from caudal.functions.dates import date_sequence
from caudal.functions.draws import DEFAULT_SEED, RandomColumnGenerator, fast_round
from caudal.functions.labels import business_key, zero_pad, recode
from caudal.operators.combine import lookup, union_by_name
from caudal.operators.numbering import reserve_id_ranges
from caudal.operators.sampling import CandidatePools, first_keys
from caudal.plans.synthesis import profile
from caudal.plans.views import customer_master
from caudal.session import run_concurrently
from caudal.sources.schemas import BRANCHES, COUNTRIES, CUSTOMERS, TRANSACTION_FIELDS
from caudal.sources.tables import read_tables


class GeneratedTransactions(NamedTuple):
    """Transaction ``rows`` and the materialized per-customer ``activity`` whose ``days`` they are exploded from."""

    rows: DataFrame
    activity: DataFrame

    def row_count(self) -> int:
        """Return the number of transactions without evaluating ``rows``."""
        return self.activity.agg(F.sum(size("days"))).first()[0] or 0


def _build_branch_pools(
    branches: DataFrame, country_codes: DataFrame
) -> CandidatePools:
    """Pool branch IDs by the country codes they contain, with the first few branches as a null-keyed fallback."""
    branch_ids = branches.groupBy("branch_id").agg(
        F.min("row_id").alias("first_row_id")
    )
    # Explode each ID into all its substrings so that the "contains" match becomes an equi-join.
    substrings = (
        branch_ids.withColumn("start", explode(sequence(lit(0), length("branch_id"))))
        .withColumn(
            "length", explode(sequence(lit(0), length("branch_id") - col("start")))
        )
        .select(
            *branch_ids.columns,
            substr("branch_id", col("start") + 1, "length").alias("country_code")
        )
    )
    matched_branches = lookup(
        substrings, country_codes, ["country_code"], "left_semi"
    ).distinct()
    fallback_branches = first_keys(
        branches, "branch_id", profile.FALLBACK_BRANCH_COUNT
    ).drop("place")
    return CandidatePools(
        union_by_name([matched_branches, fallback_branches]),
        "country_code",
        "first_row_id",
    )


def draw_transactions(
    customers: DataFrame,
    branches: DataFrame,
    countries: DataFrame,
    seed: int,
    start_date: date = bank.TRANSACTIONS_START_DATE,
    end_date: date = bank.AS_OF_DATE,
) -> GeneratedTransactions:
    """Generate transactions for each distinct customer, with a sequential ``row_id`` and a next-day ``load_date``.

    The segment determines transaction frequency and, together with the country's price level, the amount.
    Dirty customer records are kept: an unknown segment is treated as retail, an unknown country gets a
    price level of 1, and a null country defaults to the home country.
    """
    rng = RandomColumnGenerator(seed, "transactions", "customer_bits", "place")

    def get_segment_field(name: str) -> Column:
        return recode(
            "segment",
            profile.get_field_by_label(profile.SEGMENTS, name),
            getattr(profile.DEFAULT_SEGMENT, name),
        )

    country_code = coalesce("country_code", lit(bank.HOME_COUNTRY)).alias(
        "country_code"
    )
    enriched_customers = lookup(
        customer_master(customers, "segment", country_code),
        countries.select("country_code", "amount_factor"),
        ["country_code"],
    )
    customer_params = enriched_customers.select(
        "customer_id",
        "country_code",
        xxhash64("customer_id").alias("customer_bits"),
        (get_segment_field("active_days_in_30") / 30).alias("chance"),
        (get_segment_field("base_amount") * coalesce("amount_factor", lit(1.0))).alias(
            "usual_amount"
        ),
    )

    transaction_dates = RandomColumnGenerator(
        seed, "activity", "customer_bits"
    ).thin_and_repeat(
        "days",
        date_sequence(start_date, end_date),
        col("chance"),
        profile.MAX_TRANSACTIONS_PER_DAY,
    )
    branch_pools, activity = run_concurrently(
        customers.sparkSession,
        lambda: _build_branch_pools(
            branches, customers.select(country_code).distinct()
        ),
        lambda: reserve_id_ranges(
            customer_params,
            "numbers_before",
            "customer_id",
            size("days"),
            days=transaction_dates,
        ),
    )
    events = branch_pools.locate(activity).select(
        "*", posexplode("days").alias("place", "transaction_date")
    )

    row_id = col("numbers_before") + col("place") + 1
    amount = rng.lognormal("amount", col("usual_amount"), profile.AMOUNT_LOG_STDDEV)
    transactions = branch_pools.draw(events, rng.unit("branch")).select(
        row_id.alias("row_id"),
        business_key("TX", col("country_code"), zero_pad(row_id, 8)).alias(
            "transaction_id"
        ),
        "customer_id",
        "branch_id",
        "transaction_date",
        fast_round(greatest(amount, lit(profile.MIN_AMOUNT)), 2).alias("amount"),
        rng.choice("type", bank.TRANSACTION_TYPES).alias("transaction_type"),
        rng.choice("channel", profile.CHANNEL_WEIGHTS).alias("channel"),
        rng.choice("product", bank.ACCOUNT_PRODUCTS).alias("product"),
        lit(profile.CURRENCY).alias("currency"),
        rng.choice("status", profile.STATUS_WEIGHTS).alias("status"),
        date_add("transaction_date", 1).alias("load_date"),
    )
    return GeneratedTransactions(transactions, activity)


def generate_transactions(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate sixteen months of transactions for every customer."""
    customers, branches, countries = read_tables(
        spark, data_dir, CUSTOMERS, BRANCHES, COUNTRIES
    )
    return draw_transactions(customers, branches, countries, seed).rows.select(
        *TRANSACTION_FIELDS
    )

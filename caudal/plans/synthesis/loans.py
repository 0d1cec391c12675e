"""Synthetic loans: borrower assignment, loan terms and delinquency."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_add, lit, when

from caudal import bank
from caudal.functions.credit import loan_status, repayment_schedule
from caudal.functions.draws import (
    DEFAULT_SEED,
    RandomColumnGenerator,
    lookup_bounds,
    fast_round,
)
from caudal.functions.labels import business_key, customer_key, zero_pad, recode
from caudal.operators.sampling import CandidatePools
from caudal.plans.synthesis import profile
from caudal.plans.synthesis.profile import PRODUCTS, get_field_by_label
from caudal.plans.synthesis.spine import build_spine_like
from caudal.plans.views import with_customer_columns
from caudal.sources.schemas import COUNTRIES, CUSTOMERS, LOANS
from caudal.sources.tables import read_tables


def with_random_borrower(
    loans: DataFrame, customers: DataFrame, seed: int, prefix: str = bank.ID_PREFIX
) -> DataFrame:
    """Set ``customer_id`` by sampling a customer row from the loan's country, and add ``pool_size``.

    If a country has no customers, its loans fall back to the ID of that country's customer number 1.
    """
    candidates = customers.select("country_code", "row_id", "customer_id").dropna()
    pools = CandidatePools(candidates, "country_code", "row_id")
    assigned_loans = pools.draw(
        pools.locate(loans.drop("customer_id")),
        RandomColumnGenerator(seed, "loans", "row_id").unit("borrower"),
    )
    fallback_id = customer_key(
        coalesce("country_code", lit(bank.HOME_COUNTRY)), lit(1), prefix
    )
    return assigned_loans.withColumn(
        "customer_id", coalesce("customer_id", fallback_id)
    )


def draw_loans(
    spine: DataFrame,
    customers: DataFrame,
    seed: int,
    as_of: date = bank.AS_OF_DATE,
    prefix: str = bank.ID_PREFIX,
) -> DataFrame:
    """Generate one loan per spine row, with its outstanding balance on ``as_of`` but no delinquency columns."""
    rng = RandomColumnGenerator(seed, "loans", "row_id")
    term_months = rng.choice_by(
        "term", "product_type", get_field_by_label(PRODUCTS, "term_months")
    )
    principal = rng.uniform(
        "principal",
        *lookup_bounds("product_type", get_field_by_label(PRODUCTS, "principal"))
    )
    rate = rng.uniform(
        "rate", *lookup_bounds("product_type", get_field_by_label(PRODUCTS, "rate"))
    )
    loans = (
        with_random_borrower(
            spine.select("row_id", "country_code"), customers, seed, prefix
        )
        .withColumn(
            "product_type",
            rng.choice("product", get_field_by_label(PRODUCTS, "weight")),
        )
        .withColumn(
            "disbursement_date",
            rng.day(
                "start", profile.DISBURSEMENT_START_DATE, profile.DISBURSEMENT_DAYS
            ),
        )
        .withColumn(
            "maturity_date",
            date_add("disbursement_date", term_months * bank.DAYS_PER_LOAN_MONTH),
        )
        .withColumn("original_amount", fast_round(principal, 2))
    )

    schedule = repayment_schedule(
        as_of,
        speed=rng.uniform("speed", *profile.REPAYMENT_SPEED),
        markup=rng.uniform("markup", *profile.INSTALMENT_MARKUP),
    )
    product_code = recode(
        "product_type", {product: product[:3].upper() for product in PRODUCTS}
    )
    return loans.select(
        "row_id",
        business_key(
            prefix, col("country_code"), product_code, zero_pad("row_id", 6)
        ).alias("loan_id"),
        "customer_id",
        "product_type",
        "disbursement_date",
        "maturity_date",
        "original_amount",
        fast_round(schedule["scheduled_balance"], 2).alias("outstanding_balance"),
        fast_round(schedule["scheduled_payment"], 2).alias("monthly_payment"),
        fast_round(rate, 4).alias("interest_rate"),
        "country_code",
    )


def with_random_delinquency(
    loans: DataFrame, customers: DataFrame, seed: int
) -> DataFrame:
    """Set the delinquency bucket, days past due and status from the borrower's risk profile, added as ``risk_used``."""
    rng = RandomColumnGenerator(seed, "delinquency", "row_id")
    risk = col("risk_profile")
    bucket_weights = {
        label: dict(zip(bank.DPD_BUCKETS, weights, strict=True))
        for label, weights in get_field_by_label(
            profile.RISK_PROFILES, "bucket_weights"
        ).items()
    }
    return (
        with_customer_columns(loans, customers, "risk_profile")
        .withColumn(
            "risk_used",
            when(risk.isin(*profile.RISK_PROFILES), risk).otherwise(
                bank.DEFAULT_RISK_PROFILE
            ),
        )
        .withColumn("dpd_bucket", rng.choice_by("bucket", "risk_used", bucket_weights))
        .withColumn(
            "days_past_due",
            rng.integer(
                "days", *lookup_bounds("dpd_bucket", profile.BUCKET_DPD_RANGES)
            ),
        )
        .withColumn("status", loan_status())
        .drop("risk_profile")
    )


def generate_loans(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a loan table the same size as the source table, with loans assigned to existing customers."""
    countries, customers, loans = read_tables(
        spark, data_dir, COUNTRIES, CUSTOMERS, LOANS
    )
    return draw_loans(build_spine_like(countries, loans), customers, seed)


def generate_loan_delinquency(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a delinquency status for every loan, weighted by its borrower's risk profile."""
    loans, customers = read_tables(spark, data_dir, LOANS, CUSTOMERS)
    loans_with_delinquency = with_random_delinquency(loans, customers, seed)
    return loans_with_delinquency.select(
        "loan_id", "risk_used", "dpd_bucket", "days_past_due", "status"
    )


def assign_foreign_key(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Reassign each loan's foreign key to a random customer in the same country, for use as test data."""
    loans, customers = read_tables(spark, data_dir, LOANS, CUSTOMERS)
    return with_random_borrower(loans, customers, seed).select(
        "loan_id",
        "country_code",
        "pool_size",
        col("customer_id").alias("assigned_customer_id"),
    )

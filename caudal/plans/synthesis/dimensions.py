"""Synthetic customer and branch dimensions, each generated as a projection over a spine with no shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit

from caudal import bank
from caudal.functions.draws import (
    DEFAULT_SEED,
    RandomColumnGenerator,
    lookup_bounds,
    fast_round,
)
from caudal.functions.labels import business_key, customer_key, zero_pad
from caudal.plans.synthesis import profile
from caudal.plans.synthesis.profile import get_field_by_label
from caudal.plans.synthesis.spine import build_spine, build_spine_like
from caudal.sources.schemas import COUNTRIES, CUSTOMERS
from caudal.sources.tables import read_table, read_tables


def draw_customers(
    spine: DataFrame, seed: int, prefix: str = bank.ID_PREFIX
) -> DataFrame:
    """Generate one clean customer per spine row, with a credit score in the range for its risk profile."""
    rng = RandomColumnGenerator(seed, "customers", "row_id")
    country_code = col("country_code")
    score_bounds = lookup_bounds(
        "risk_profile", get_field_by_label(profile.RISK_PROFILES, "score")
    )
    manager = concat(
        rng.choice("manager", profile.MANAGERS), lit(" ("), country_code, lit(")")
    )
    return spine.withColumn(
        "risk_profile",
        rng.choice("risk", get_field_by_label(profile.RISK_PROFILES, "weight")),
    ).select(
        "row_id",
        customer_key(country_code, col("row_id"), prefix).alias("customer_id"),
        concat_ws(" ", lit("Cliente"), country_code, zero_pad("local_no", 4)).alias(
            "customer_name"
        ),
        rng.choice("segment", get_field_by_label(profile.SEGMENTS, "weight")).alias(
            "segment"
        ),
        "country_code",
        "country_name",
        rng.element("city", col("cities")).alias("city"),
        rng.integer("score", *score_bounds).alias("credit_score"),
        "risk_profile",
        rng.choice("kyc", profile.KYC_WEIGHTS).alias("kyc_status"),
        rng.day(
            "acquired", profile.ACQUISITION_START_DATE, profile.ACQUISITION_DAYS
        ).alias("acquisition_date"),
        manager.alias("relationship_manager"),
    )


def draw_branches(
    spine: DataFrame, seed: int, prefix: str = bank.ID_PREFIX
) -> DataFrame:
    """Generate one clean branch per spine row, with random coordinates inside its country's bounding box."""
    rng = RandomColumnGenerator(seed, "branches", "row_id")
    return spine.withColumn("city", rng.element("city", col("cities"))).select(
        "row_id",
        business_key("SUC", col("country_code"), zero_pad("row_id", 4)).alias(
            "branch_id"
        ),
        concat(lit(f"{prefix} "), "city", lit(" #"), "local_no").alias("branch_name"),
        "city",
        "country_code",
        "country_name",
        rng.choice("type", profile.BRANCH_TYPE_WEIGHTS).alias("branch_type"),
        rng.choice("region", bank.REGIONS).alias("region"),
        fast_round(rng.uniform("latitude", col("lat_min"), col("lat_max")), 6).alias(
            "latitude"
        ),
        fast_round(rng.uniform("longitude", col("lon_min"), col("lon_max")), 6).alias(
            "longitude"
        ),
    )


def generate_customers(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a clean customer table with the same row count per country as the source table."""
    return draw_customers(
        build_spine_like(*read_tables(spark, data_dir, COUNTRIES, CUSTOMERS)), seed
    )


def generate_branches(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a clean branch table with the branch counts configured in the country settings."""
    return draw_branches(
        build_spine(read_table(spark, data_dir, COUNTRIES), col("branches")), seed
    )

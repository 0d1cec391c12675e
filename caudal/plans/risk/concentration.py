"""Concentration risk: the share of a portfolio owed by its largest borrowers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, try_divide

from caudal.functions.money import to_cents, from_cents
from caudal.functions.values import is_positive
from caudal.operators.combine import lookup
from caudal.operators.versions import top_n_per_key
from caudal.plans.views import with_customer_columns
from caudal.sources.schemas import CUSTOMERS, LOANS
from caudal.sources.storage import materialize
from caudal.sources.tables import read_tables


def rank_top_borrowers(
    loans: DataFrame, customers: DataFrame, places: int
) -> DataFrame:
    """Return each country's top ``places`` borrowers by exposure, with individual and cumulative portfolio shares."""
    outstanding_loans = loans.filter(
        col("customer_id").isNotNull()
        & col("country_code").isNotNull()
        & is_positive("outstanding_balance")
    )
    exposures = outstanding_loans.groupBy("country_code", "customer_id").agg(
        count("*").alias("loans"), F.sum(to_cents("outstanding_balance")).alias("cents")
    )
    portfolios = outstanding_loans.groupBy("country_code").agg(
        F.sum(to_cents("outstanding_balance")).alias("portfolio")
    )
    cumulative_cents = F.sum("cents").over(
        Window.partitionBy("country_code").orderBy("place")
    )
    top_borrowers = materialize(
        top_n_per_key(
            exposures, ["country_code"], [desc("cents"), "customer_id"], places
        )
        .withColumn("cents_so_far", cumulative_cents)
        .join(portfolios, "country_code")
    )
    matched_customers = lookup(
        customers, top_borrowers.select("customer_id"), ["customer_id"], "left_semi"
    )
    return with_customer_columns(top_borrowers, matched_customers, "segment").select(
        "country_code",
        "place",
        "customer_id",
        "segment",
        "loans",
        from_cents("cents").alias("exposure"),
        try_divide("cents", "portfolio").alias("exposure_share"),
        try_divide("cents_so_far", "portfolio").alias("cumulative_share"),
    )


def top_exposures(spark: SparkSession, data_dir: str, *, places: int = 20) -> DataFrame:
    """Return the largest borrowers in each country and their share of its portfolio."""
    return rank_top_borrowers(*read_tables(spark, data_dir, LOANS, CUSTOMERS), places)

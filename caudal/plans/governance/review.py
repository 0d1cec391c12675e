"""Periodic audits of the security controls: grant validity and re-identification risk after masking."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    when,
    zeroifnull,
)

from caudal import bank
from caudal.functions.values import sum_or_zero
from caudal.plans.governance.access import (
    ALL_COUNTRIES,
    is_grant_active,
    scopes_for_country,
)
from caudal.plans.governance.masking import CUSTOMER_POLICY, MaskingPolicy, mask_columns
from caudal.plans.views import get_country_codes, customer_master
from caudal.sources.schemas import COUNTRIES, CUSTOMERS, GRANTS
from caudal.sources.tables import read_table, read_tables


def review_grants(
    grants_df: DataFrame,
    customers_df: DataFrame,
    country_codes: Sequence[str],
    day: date,
) -> DataFrame:
    """Return a ``finding`` for each grant and the number of customers it gives access to on ``day``.

    A grant is redundant if the principal already holds the same role through a wildcard grant or through an
    earlier grant for the same country.
    """
    customer_counts_df = (
        customer_master(
            customers_df,
            explode(scopes_for_country("country_code")).alias("country_code"),
        )
        .groupBy("country_code")
        .agg(count("*").alias("customers"))
    )
    country_code = col("country_code")
    is_active = is_grant_active(day)
    grantee_keys = ["principal", "role_name"]
    has_wildcard_grant = bool_or(is_active & (country_code == ALL_COUNTRIES)).over(
        Window.partitionBy(*grantee_keys)
    )
    first_active_grant_id = F.min(when(is_active, col("grant_id"))).over(
        Window.partitionBy(*grantee_keys, country_code)
    )
    finding = (
        when(col("valid_to") < day, "expired")
        .when(col("valid_from") > day, "future")
        .when(
            country_code.isNull() | ~country_code.isin(ALL_COUNTRIES, *country_codes),
            "unlisted_country",
        )
        .when(
            (has_wildcard_grant & (country_code != ALL_COUNTRIES))
            | (col("grant_id") > first_active_grant_id),
            "redundant",
        )
        .otherwise("in_force")
    )
    return grants_df.join(customer_counts_df, "country_code", "left").select(
        "grant_id",
        *grantee_keys,
        "country_code",
        finding.alias("finding"),
        zeroifnull(when(is_active, col("customers"))).alias("customers_visible"),
    )


def measure_k_anonymity(masked_df: DataFrame, smallest_crowd: int) -> DataFrame:
    """Count, per country, the rows that are unique or in an equivalence class smaller than ``smallest_crowd`` (k)."""
    class_size = col("size")
    equivalence_classes_df = masked_df.groupBy(*masked_df.columns).agg(
        count("*").alias("size")
    )
    return equivalence_classes_df.groupBy("country_code").agg(
        F.sum(class_size).alias("customers"),
        count_if(class_size == 1).alias("singled_out"),
        sum_or_zero(when(class_size < smallest_crowd, class_size)).alias(
            "in_small_crowds"
        ),
        (count("*") / F.sum(class_size)).alias("mean_guess_chance"),
    )


def access_review(
    spark: SparkSession, data_dir: str, *, day: date = bank.AS_OF_DATE
) -> DataFrame:
    """Classify each grant as active, expired, future, unlisted country or redundant, and count its visible customers."""
    grants_df, customers_df, countries_df = read_tables(
        spark, data_dir, GRANTS, CUSTOMERS, COUNTRIES
    )
    return review_grants(grants_df, customers_df, get_country_codes(countries_df), day)


def reidentification_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    role: str = "analista",
    policy: MaskingPolicy = CUSTOMER_POLICY,
    smallest_crowd: int = 5,
) -> DataFrame:
    """Measure how many customers a role could re-identify from the columns visible to it.

    Customers are deduplicated first, since duplicate rows add no anonymity. Distinct rows with a null id count as
    separate customers.
    """
    raw_df = read_table(spark, data_dir, CUSTOMERS)
    null_id_df = raw_df.filter(col("customer_id").isNull()).drop("row_id").distinct()
    customers_df = customer_master(
        raw_df, *raw_df.drop("row_id", "customer_id").columns
    ).unionByName(null_id_df)
    return measure_k_anonymity(
        mask_columns(customers_df, policy, [role]), smallest_crowd
    )

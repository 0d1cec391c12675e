"""Detect customers whose transaction volume is an outlier within their peer group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from caudal.functions.dates import month_start
from caudal.functions.money import from_cents
from caudal.operators.quantiles import with_group_quantiles
from caudal.plans.aml.alerts import filter_monitored_transactions
from caudal.plans.views import with_customer_columns
from caudal.sources.schemas import CUSTOMERS, TRANSACTIONS
from caudal.sources.tables import read_tables

PEER_GROUP_COLUMNS = ["month_start", "country_code", "segment"]


def detect_peer_outliers(
    transactions_df: DataFrame,
    customers_df: DataFrame,
    spreads: float,
    fewest_peers: int,
) -> DataFrame:
    """Compare each known customer's monthly volume with the exact quartiles of their country and segment.

    The threshold is ``Q3 + spreads * IQR``. Unlike the mean and standard deviation, quartiles are robust
    to the outliers being detected.
    """
    volumes_df = (
        filter_monitored_transactions(transactions_df)
        .groupBy("customer_id", month_start("transaction_date").alias("month_start"))
        .agg(zeroifnull(F.sum("cents")).alias("cents"))
    )
    enriched_df = with_customer_columns(
        volumes_df, customers_df, "country_code", "segment", "kyc_status", how="inner"
    )
    quartiles_df = with_group_quantiles(
        enriched_df,
        PEER_GROUP_COLUMNS,
        "cents",
        "customer_id",
        {"q1": 0.25, "q3": 0.75},
        "peers",
    )
    upper_fence = col("q3") + spreads * (col("q3") - col("q1"))
    return quartiles_df.select(
        "customer_id",
        *PEER_GROUP_COLUMNS,
        "kyc_status",
        from_cents("cents").alias("volume"),
        "peers",
        (upper_fence / 100).alias("threshold"),
        ((col("peers") >= fewest_peers) & (col("cents") > upper_fence)).alias(
            "outlier"
        ),
    )


def aml_peer_outliers(
    spark: SparkSession, data_dir: str, *, spreads: float = 3.0, fewest_peers: int = 8
) -> DataFrame:
    """Flag customers whose monthly volume is far above that of peers in their country and segment."""
    return detect_peer_outliers(
        *read_tables(spark, data_dir, TRANSACTIONS, CUSTOMERS), spreads, fewest_peers
    )

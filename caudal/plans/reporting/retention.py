"""Month-over-month customer retention, acquisition and churn, estimated from stored sketches.

A theta sketch stores the smallest hashes of a set. Unlike other distinct-count sketches, it supports intersection and
set difference, so any two months can be compared without rereading their transactions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    col,
    explode,
    lit,
    months_between,
    sequence,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from caudal import bank
from caudal.functions.dates import month_start
from caudal.plans.views import is_approved
from caudal.sources.schemas import TRANSACTIONS
from caudal.sources.storage import (
    resolve_output_folder,
    replace_partitions,
    replace_table,
)
from caudal.sources.tables import read_table

ALL_PRODUCTS = "ALL"
# A sketch stores 2**16 hashes (0.5 MB), so smaller sets are counted exactly. For larger sets the standard error is at
# most 0.4% of the union of both months' customers, so a 2% error is five standard errors.
SKETCH_BITS = 16
_SKETCH_KEY = ["month_start", "product"]


def build_monthly_sketches(
    transactions: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Build a monthly ``sketch`` of customers with an approved transaction, per account product and overall."""
    approved = transactions.filter(is_approved()).dropna(
        subset=["customer_id", "transaction_date"]
    )
    account_product = when(col("product").isin(*bank.ACCOUNT_PRODUCTS), col("product"))
    # Hash the ids first, because the sketch would ignore an empty string.
    sketches = approved.groupBy(
        month_start("transaction_date").alias("month_start"),
        account_product.alias("product"),
    ).agg(theta_sketch_agg(xxhash64("customer_id"), sketch_bits).alias("sketch"))
    exploded = sketches.withColumn(
        "product", explode(array_compact(array("product", lit(ALL_PRODUCTS))))
    )
    return exploded.groupBy(*_SKETCH_KEY).agg(
        theta_union_agg("sketch", sketch_bits).alias("sketch")
    )


def _sketch_difference(sketch: Column, other: Column) -> Column:
    return when(other.isNull(), sketch).otherwise(theta_difference(sketch, other))


def compute_retention(sketches: DataFrame, months_apart: int = 1) -> DataFrame:
    """Estimate retained (``kept``), acquired (``won``) and churned (``lost``) customers per month and product.

    Each month is compared with the month ``months_apart`` months earlier. It is included whenever both fall within
    the date range of the sketches, even if it had no active customers.
    """
    if months_apart < 1:
        raise ValueError("the months to compare must be at least one apart")
    bounds = sketches.agg(
        F.min("month_start").alias("first"), F.max("month_start").alias("last")
    )
    max_offset = months_between("last", "first").cast("int")
    grid = (
        bounds.withColumn(
            "number",
            explode(
                when(
                    max_offset >= months_apart, sequence(lit(months_apart), max_offset)
                )
            ),
        )
        .withColumn("product", explode(lit([*bank.ACCOUNT_PRODUCTS, ALL_PRODUCTS])))
        .select(add_months("first", "number").alias("month_start"), "product")
    )
    for name, offset in {"now": 0, "before": months_apart}.items():
        shifted = sketches.withColumn("month_start", add_months("month_start", offset))
        grid = grid.join(shifted.withColumnRenamed("sketch", name), _SKETCH_KEY, "left")
    current, prior = col("now"), col("before")
    cohorts = {
        "kept": theta_intersection(current, prior),
        "won": _sketch_difference(current, prior),
        "lost": _sketch_difference(prior, current),
    }
    return grid.select(
        *_SKETCH_KEY,
        *[
            zeroifnull(theta_sketch_estimate(sketch)).alias(name)
            for name, sketch in cohorts.items()
        ],
    )


def approx_customer_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: date | None = None,
    months_apart: int = 1,
) -> DataFrame:
    """Estimate month-over-month retained, acquired and churned customers, per account product and overall.

    If ``since`` is set, only sketches from that month onward are rebuilt. Earlier months reuse the stored sketches.
    """
    transactions = read_table(spark, data_dir, TRANSACTIONS)
    write_fn = replace_table
    if since:
        transactions = transactions.filter(
            col("transaction_date") >= since.replace(day=1)
        )
        write_fn = replace_partitions
    path = f"{resolve_output_folder(spark, out_dir)}/customer_sketches"
    return compute_retention(
        write_fn(build_monthly_sketches(transactions), path, ["month_start"]),
        months_apart,
    )

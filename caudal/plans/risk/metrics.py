"""Non-performing loan (NPL) and delinquency ratios shared by all reports.

Loans are classified by days past due, regardless of their stored bucket or status. Written-off and repaid
loans are therefore included, and loans with null or negative days past due are excluded. Each ratio is a
ratio of sums, so reports can roll the sums up further before dividing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, grouping_id, try_divide

from caudal import bank
from caudal.functions.credit import dpd_bucket, has_valid_dpd
from caudal.functions.labels import recode
from caudal.functions.values import sum_columns
from caudal.plans.views import with_customer_columns
from caudal.sources.schemas import CUSTOMERS, LOANS
from caudal.sources.tables import read_table, read_tables

# Defined as SQL strings so that these reports and the measures published to the catalog share one definition.
RATIO_TEMPLATE = "try_divide({part}, balance)"
RATIO_NUMERATORS = {"npl_ratio": "npl_balance", "mora_ratio": "mora_balance"}


def exposure_expressions(
    npl_days: int = bank.NPL_DAYS, mora_days: int = bank.DELINQUENCY_DAYS
) -> dict[str, str]:
    """Return per-loan SQL expressions for the additive measures: count and total, NPL and delinquent balance."""
    balance = "coalesce(nanvl(outstanding_balance, NULL), 0)"
    return {
        "loans": "1L",
        "balance": balance,
        "npl_balance": f"if(days_past_due > {npl_days:d}, {balance}, 0)",
        "mora_balance": f"if(days_past_due > {mora_days:d}, {balance}, 0)",
    }


def aggregate_exposure(
    loans: DataFrame,
    by: Sequence[Column | str],
    npl_days: int = bank.NPL_DAYS,
    mora_days: int = bank.DELINQUENCY_DAYS,
) -> DataFrame:
    """Aggregate the loan count and the total, NPL and delinquent balances per group."""
    exprs = exposure_expressions(npl_days, mora_days)
    return (
        loans.filter(has_valid_dpd())
        .groupBy(*by)
        .agg(*[F.sum(expr(exprs[name])).alias(name) for name in exprs])
    )


def _ratio_columns() -> list[Column]:
    return [
        expr(RATIO_TEMPLATE.format(part=numerator)).alias(name)
        for name, numerator in RATIO_NUMERATORS.items()
    ]


def compute_risk_metrics(
    loans: DataFrame,
    by: Sequence[str],
    npl_days: int = bank.NPL_DAYS,
    mora_days: int = bank.DELINQUENCY_DAYS,
) -> DataFrame:
    """Compute ``loans``, ``balance``, ``npl_ratio`` and ``mora_ratio`` per group; a zero balance gives null ratios."""
    return aggregate_exposure(loans, by, npl_days, mora_days).select(
        *by, "loans", "balance", *_ratio_columns()
    )


def build_borrower_cube(
    loans: DataFrame, customers: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the risk metrics and distinct ``borrowers`` for every subset of the customer attributes ``by``.

    ``rolled_up`` is the grouping ID, with a bit set for each rolled-up attribute. Each borrower belongs to exactly
    one cell, so pre-aggregating by borrower makes the distinct count additive, and only the base cells are cubed.
    """
    borrowers = with_customer_columns(
        aggregate_exposure(loans, ["customer_id"]), customers, *by
    )
    cells = borrowers.groupBy(*by).agg(
        count("customer_id").alias("borrowers"), *sum_columns(*exposure_expressions())
    )
    cube = cells.cube(*by).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *sum_columns("borrowers", *exposure_expressions()),
    )
    return cube.select(
        "rolled_up", *by, "loans", "borrowers", "balance", *_ratio_columns()
    )


def build_aging_report(loans: DataFrame) -> DataFrame:
    """Compute loan count, balance and balance share per delinquency bucket at product, country and total ``grain``."""
    by = ["dpd_bucket", "country_code", "product_type"]
    grain = recode(grouping_id(), {0b000: "product", 0b001: "country", 0b011: "total"})
    buckets = (
        aggregate_exposure(loans.withColumn("dpd_bucket", dpd_bucket()), by)
        .groupingSets([by, by[:2], by[:1]], *by)
        .agg(grain.alias("grain"), *sum_columns("loans", "balance"))
    )
    partition_cols = ["grain", "country_code", "product_type"]
    share = try_divide(
        "balance", F.sum("balance").over(Window.partitionBy(*partition_cols))
    )
    return buckets.select(
        *partition_cols, "dpd_bucket", "loans", "balance", share.alias("balance_share")
    )


def portfolio_risk_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = ("country_code", "product_type"),
    npl_days: int = bank.NPL_DAYS,
    mora_days: int = bank.DELINQUENCY_DAYS,
) -> DataFrame:
    """Compute the loan book's NPL and delinquency ratios, grouped by country and product by default."""
    return compute_risk_metrics(
        read_table(spark, data_dir, LOANS), by, npl_days, mora_days
    )


def borrower_risk_cube(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = ("segment", "risk_profile", "kyc_status"),
) -> DataFrame:
    """Build a drill-down cube of risk metrics by segment, risk profile and KYC status."""
    return build_borrower_cube(*read_tables(spark, data_dir, LOANS, CUSTOMERS), by)


def delinquency_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the aging report: balance per delinquency bucket by country and product, with subtotals."""
    return build_aging_report(read_table(spark, data_dir, LOANS))

"""Feature engineering for the credit models."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, datediff, lit, when, zeroifnull

from caudal import bank
from caudal.functions.credit import has_valid_dpd, is_default, valid_score
from caudal.functions.values import is_positive, nan_to_null, fraction_where
from caudal.operators.combine import lookup
from caudal.plans.views import current_transactions, customer_master, is_rejected
from caudal.sources.schemas import CUSTOMERS, LOANS, TRANSACTIONS
from caudal.sources.storage import resolve_output_folder, replace_table
from caudal.sources.tables import read_tables


def build_borrower_features(
    customers: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Build profile and transaction features up to ``as_of`` for every customer ID found in either input."""
    tenure = datediff(lit(as_of), "acquisition_date")
    profiles = customer_master(
        customers,
        "segment",
        "risk_profile",
        "kyc_status",
        valid_score().alias("credit_score"),
        when(tenure >= 0, tenure).alias("tenure_days"),
    )
    transaction_stats = (
        current_transactions(transactions)
        .filter(col("transaction_date") <= as_of)
        .groupBy("customer_id")
        .agg(
            count("*").alias("tx_count"),
            avg(when(is_positive("amount"), col("amount"))).alias("tx_mean_amount"),
            fraction_where(is_rejected()).alias("tx_rejection_rate"),
        )
    )
    return profiles.join(transaction_stats, "customer_id", "full")


def build_loan_features(
    loans: DataFrame,
    customers: DataFrame,
    transactions: DataFrame,
    as_of: date = bank.AS_OF_DATE,
    *extra_cols: Column,
) -> DataFrame:
    """Return one row per loan with its IDs, features, any ``extra_cols`` and ``label`` (null if unknown).

    The label is derived from days past due, so that column and the bucket and status based on it are excluded to
    prevent target leakage.
    """
    return lookup(
        loans, build_borrower_features(customers, transactions, as_of), ["customer_id"]
    ).select(
        "loan_id",
        "customer_id",
        when(has_valid_dpd(), is_default().cast("int")).alias("label"),
        "product_type",
        nan_to_null("original_amount").alias("original_amount"),
        nan_to_null("interest_rate").alias("interest_rate"),
        "segment",
        "risk_profile",
        "kyc_status",
        "credit_score",
        "tenure_days",
        zeroifnull("tx_count").alias("tx_count"),
        "tx_mean_amount",
        "tx_rejection_rate",
        *extra_cols,
    )


def load_labelled_features(
    spark: SparkSession, data_dir: str, as_of: date = bank.AS_OF_DATE
) -> DataFrame:
    """Read the source tables and build features for the loans with a known label."""
    loans, customers, transactions = read_tables(
        spark, data_dir, LOANS, CUSTOMERS, TRANSACTIONS
    )
    return build_loan_features(
        loans.filter(has_valid_dpd()), customers, transactions, as_of
    )


def join_valid_credit_scores(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the borrower's ``credit_score`` and ``segment``, keeping only loans whose borrower has a valid score."""
    borrowers = customer_master(customers, "segment", "credit_score").filter(
        valid_score().isNotNull()
    )
    return lookup(loans, borrowers, ["customer_id"], "inner")


def credit_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date = bank.AS_OF_DATE,
) -> DataFrame:
    """Overwrite the feature table: one row per loan with borrower, loan and transaction features."""
    features = load_labelled_features(spark, data_dir, as_of).drop("customer_id")
    return replace_table(
        features, f"{resolve_output_folder(spark, out_dir)}/credit_features"
    )

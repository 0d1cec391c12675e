"""Alert summaries and investigation cases for compliance review."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    unix_date,
    when,
)

from caudal import bank
from caudal.functions.labels import case_when
from caudal.functions.values import sum_columns
from caudal.plans.aml.alerts import DEFAULT_THRESHOLDS, AlertThresholds, generate_alerts
from caudal.plans.aml.network import find_linked_groups
from caudal.plans.views import customer_master
from caudal.sources.schemas import CUSTOMERS, LEDGER, TRANSACTIONS
from caudal.sources.tables import read_tables

LOOKBACK_DAYS = 90


def _is_kyc_verified() -> Column:
    return col("kyc_status").eqNullSafe(bank.KYC_VALID)


def _alert_description(limits: AlertThresholds) -> Column:
    limit_text = f"USD {limits.reporting_limit:,}"
    floor_text = f"USD {limits.structuring_floor:,}"
    rule_phrases = {
        "large_amount": f"of {limit_text} or more on",
        "structuring": f"from {floor_text} to just below {limit_text} in the {limits.structuring_days} days up to",
        "spike": f"far above the customer's previous {limits.spike_history_days} days on",
    }
    format_args = (
        "transactions",
        col("alert_date").cast("string"),
        col("amount").cast("string"),
    )
    descriptions = {
        rule: format_string(
            f"%d transaction(s) {phrase} %s, USD %s in total.", *format_args
        )
        for rule, phrase in rule_phrases.items()
    }
    return case_when("rule", descriptions)


def build_alert_briefs(
    alerts_df: DataFrame,
    customers_df: DataFrame,
    limits: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Enrich each alert with customer attributes, the number of recent prior alerts and a ``brief`` summary.

    The text comes from fixed templates, so it only states what is in the data. A customer has at most
    three alerts per day, which limits skew in the window and the join.
    """
    lookback_window = (
        Window.partitionBy("customer_id")
        .orderBy(unix_date("alert_date"))
        .rangeBetween(-LOOKBACK_DAYS, -1)
    )
    enriched_df = alerts_df.withColumn(
        "earlier_alerts", count("*").over(lookback_window)
    ).join(
        customer_master(customers_df, "country_code", "segment", "kyc_status"),
        "customer_id",
        "left",
    )
    history_note = format_string(
        f"%d alert(s) in the {LOOKBACK_DAYS} days before.", "earlier_alerts"
    )
    kyc_note = when(~_is_kyc_verified(), "No valid identity check is on file.")
    return enriched_df.withColumn(
        "brief", concat_ws(" ", _alert_description(limits), history_note, kyc_note)
    )


def build_cases(
    alerts_df: DataFrame, groups_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Build one case per linked group with alerts, and one per alerted customer outside any group."""
    customer_alerts_df = alerts_df.groupBy("customer_id").agg(
        count("*").alias("alerts"),
        count_if(col("rule") == "structuring").alias("structuring_alerts"),
        F.min("alert_date").alias("first_alert"),
        F.max("alert_date").alias("last_alert"),
    )
    return (
        customer_alerts_df.join(groups_df, "customer_id", "left")
        .join(customer_master(customers_df, "kyc_status"), "customer_id", "left")
        .groupBy(coalesce("group_id", "customer_id").alias("case_id"))
        .agg(
            coalesce(F.max("group_size"), lit(1)).alias("linked_customers"),
            count("*").alias("alerted_customers"),
            count_if(~_is_kyc_verified()).alias("unverified_customers"),
            *sum_columns("alerts", "structuring_alerts"),
            F.min("first_alert").alias("first_alert"),
            F.max("last_alert").alias("last_alert"),
        )
    )


def aml_alert_briefs(
    spark: SparkSession, data_dir: str, *, limits: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Generate a plain-language summary of each alert from its metrics and the customer record."""
    transactions_df, customers_df = read_tables(
        spark, data_dir, TRANSACTIONS, CUSTOMERS
    )
    return build_alert_briefs(
        generate_alerts(transactions_df, limits), customers_df, limits
    )


def aml_cases(
    spark: SparkSession, data_dir: str, *, limits: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Group alerts into cases, combining customers who are linked by large transfers."""
    transactions_df, ledger_df, customers_df = read_tables(
        spark, data_dir, TRANSACTIONS, LEDGER, CUSTOMERS
    )
    return build_cases(
        generate_alerts(transactions_df, limits),
        find_linked_groups(ledger_df, limits.reporting_limit),
        customers_df,
    )

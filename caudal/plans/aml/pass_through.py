"""Detect pass-through accounts, where large incoming transfers are forwarded shortly after receipt."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from caudal.functions.money import decimal_cents, from_cents
from caudal.operators.asof import asof_join
from caudal.operators.combine import lookup
from caudal.plans.views import deduplicate_ledger
from caudal.sources.schemas import LEDGER
from caudal.sources.storage import materialize
from caudal.sources.tables import read_table


@dataclass(frozen=True)
class PassThroughRule:
    """Alert on a receipt of ``least_amount`` or more if at least ``least_percent`` is forwarded ``within_hours``."""

    least_amount: int = 5_000
    least_percent: int = 80
    within_hours: int = 72


def find_onward_transfers(
    ledger_df: DataFrame, rule: PassThroughRule = PassThroughRule()
) -> DataFrame:
    """Return one row per large receipt, with the count and total of the recipient's onward transfers in the time limit.

    Only positive transfers between different customers are considered. Each outgoing transfer is attributed to the
    sender's latest large receipt strictly before it, which prevents double counting. Ties on timestamp are broken by
    largest amount, then lowest entry id.
    """
    eligible_df = ledger_df.filter(
        (col("customer_id") != col("counterparty_id")) & (col("amount") > 0)
    )
    transfer_cols = [
        "customer_id",
        "counterparty_id",
        "posted_at",
        decimal_cents("amount").alias("cents"),
    ]
    transfers_df = materialize(deduplicate_ledger(eligible_df, *transfer_cols))
    receipts_df = transfers_df.filter(col("cents") >= 100 * rule.least_amount).select(
        "entry_id",
        col("counterparty_id").alias("customer_id"),
        col("customer_id").alias("payer_id"),
        col("posted_at").alias("received_at"),
        col("cents").alias("received"),
    )
    attributed_df = asof_join(
        transfers_df.select("customer_id", "posted_at", "cents"),
        receipts_df.drop("payer_id"),
        ["customer_id"],
        "posted_at",
        "received_at",
        inclusive=False,
        tolerance=timedelta(hours=rule.within_hours),
        ties=[desc("received"), "entry_id"],
    )
    onward_totals_df = attributed_df.groupBy("entry_id").agg(
        count("*").alias("transfers_out"), F.sum("cents").alias("passed_on")
    )
    return (
        lookup(receipts_df, onward_totals_df, ["entry_id"])
        .fillna(0, ["transfers_out", "passed_on"])
        .withColumn(
            "is_alert", col("passed_on") / col("received") >= rule.least_percent / 100
        )
        .withColumns({name: from_cents(name) for name in ("received", "passed_on")})
    )


def aml_pass_through(
    spark: SparkSession, data_dir: str, *, rule: PassThroughRule = PassThroughRule()
) -> DataFrame:
    """Trace each large incoming transfer and flag those that were mostly forwarded within the rule's time limit."""
    return find_onward_transfers(read_table(spark, data_dir, LEDGER), rule)

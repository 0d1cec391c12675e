"""Find groups of customers linked by large internal transfers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from caudal.functions.money import decimal_cents, from_cents
from caudal.functions.values import sum_or_zero
from caudal.operators.combine import union_by_name
from caudal.operators.components import connected_components
from caudal.plans.aml.alerts import DEFAULT_THRESHOLDS
from caudal.plans.views import deduplicate_ledger
from caudal.sources.schemas import LEDGER
from caudal.sources.storage import materialize
from caudal.sources.tables import read_table


def find_linked_groups(ledger_df: DataFrame, smallest_link: int) -> DataFrame:
    """Return each customer involved in a large transfer, with their group and total amounts sent and received.

    A group is a connected component of the undirected graph of transfers of at least ``smallest_link``. Its id
    is the lowest customer id in the component.
    """
    large_entries_df = ledger_df.filter(
        (col("amount") >= smallest_link)
        & (col("customer_id") != col("counterparty_id"))
    )
    transfers_df = deduplicate_ledger(
        large_entries_df,
        "customer_id",
        "counterparty_id",
        decimal_cents("amount").alias("cents"),
    )
    edges_df = materialize(
        transfers_df.groupBy("customer_id", "counterparty_id").agg(
            F.sum("cents").alias("cents")
        )
    )

    endpoints_df = union_by_name(
        [
            edges_df.select("customer_id", col("cents").alias("sent")),
            edges_df.select(
                col("counterparty_id").alias("customer_id"),
                col("cents").alias("received"),
            ),
        ]
    )
    totals_df = endpoints_df.groupBy("customer_id").agg(
        from_cents(sum_or_zero("sent")).alias("sent_amount"),
        from_cents(sum_or_zero("received")).alias("received_amount"),
    )
    components_df = connected_components(edges_df, "customer_id", "counterparty_id")
    return components_df.toDF("customer_id", "group_id", "group_size").join(
        totals_df, "customer_id"
    )


def aml_linked_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    smallest_link: int = DEFAULT_THRESHOLDS.reporting_limit
) -> DataFrame:
    """Group customers connected by large transfers so that their alerts can be combined into one case."""
    return find_linked_groups(read_table(spark, data_dir, LEDGER), smallest_link)

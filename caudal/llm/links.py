"""Build connected components from the edges found within tasks, without creating a Spark row per edge.

Exact duplicates are collapsed beforehand into a single *member*, identified by their lowest id, with the number of
rows in ``copies``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, zeroifnull

from caudal.operators.combine import lookup
from caudal.operators.components import connected_components, find_component_roots

EDGE_SUMMARY_SCHEMA = "member bigint, root bigint, links bigint"


def summarise_edges(rows: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Summarise edges between row indices as each connected ``member``, its degree (``links``) and its local ``root``."""
    members = rows["member"].to_numpy()
    copies = rows["copies"].to_numpy()
    degrees = np.bincount(
        np.append(src, dst), copies[np.append(dst, src)], len(rows)
    ).astype(np.int64)
    summary = pa.table(
        {
            "member": members,
            "root": members[find_component_roots(len(rows), src, dst)],
            "links": degrees,
        }
    )
    return summary.filter(degrees > 0)


def with_components(members: DataFrame, edge_summaries: DataFrame) -> DataFrame:
    """Add each member's ``component_id`` and per-copy degree ``n_links`` from materialized edge summaries."""
    components = connected_components(
        edge_summaries.filter(col("member") != col("root")), "member", "root"
    )
    degrees = edge_summaries.groupBy("member").agg(F.sum("links").alias("links"))
    joined = lookup(
        lookup(members, degrees, ["member"]),
        components.toDF("member", "component", "_"),
        ["member"],
    )
    return joined.select(
        *members.columns,
        coalesce("component", "member").alias("component_id"),
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
    )

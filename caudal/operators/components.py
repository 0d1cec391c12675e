"""Connected components by randomized contraction.

Each pass orders the nodes randomly and partitions the edges by their later endpoint. A task merges
the nodes connected by its own edges into the earliest of them, so a node only survives if it comes
first in some neighbourhood. This removes a constant fraction of the nodes per pass, whatever the shape of
the graph (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020), and far more
once a task holds a large part of a component. When tasks merge the same node into different roots,
those roots are linked by edges in the next pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from caudal.operators.combine import lookup
from caudal.sources.storage import materialize

MAX_EDGES_IN_MEMORY = 1_000_000


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's component, using in-memory union-find over the given edges."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _merge_within_partitions(edges: DataFrame, edges_in_memory: int) -> DataFrame:
    """Return each ``node`` with its local ``root``, once per chunk of edges that it occurs in."""

    def merge_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.chunked_array(
            chunk["early"].chunks + chunk["late"].chunks
        ).combine_chunks()
        encoded = endpoints.field("node").dictionary_encode()
        codes = encoded.indices.to_numpy()
        hashes = np.empty(len(encoded.dictionary), np.int64)
        hashes[codes] = endpoints.field("ticket").to_numpy()
        sort_order = np.argsort(hashes, kind="stable")
        roots = find_component_roots(
            len(sort_order), *np.argsort(sort_order)[codes].reshape(2, -1)
        )
        nodes = encoded.dictionary.take(sort_order)
        return pa.record_batch({"node": nodes, "root": nodes.take(roots)})

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_in_memory:
                yield merge_chunk(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield merge_chunk(pa.Table.from_batches(buffer))

    node_type = edges.schema["early"].dataType["node"].dataType.simpleString()
    return edges.mapInArrow(merge_partition, f"node {node_type}, root {node_type}")


def _contract_graph(
    edges: DataFrame, iteration: int, edges_in_memory: int
) -> DataFrame:
    """Run one contraction pass, returning a row per ``node`` and ``root``, with the lowest root as its ``parent``."""
    endpoints = [
        struct(
            xxhash64(col_name, lit(iteration)).alias("ticket"),
            col(col_name).alias("node"),
        )
        for col_name in edges.columns
    ]
    # Rebalancing splits a high-degree node's edges across tasks. Sorting keeps a node's edges in one chunk, and
    # ensures that a task retried after executor loss produces the same chunks and therefore the same roots.
    partitioned = (
        edges.select(
            least(*endpoints).alias("early"), greatest(*endpoints).alias("late")
        )
        .hint("rebalance", "late")
        .sortWithinPartitions("late.ticket", "late", "early")
    )
    roots = (
        _merge_within_partitions(partitioned, edges_in_memory)
        .repartition("node")
        .distinct()
    )
    return materialize(
        roots.withColumn("parent", F.min("root").over(Window.partitionBy("node")))
    )


def connected_components(
    edges: DataFrame,
    source: str,
    target: str,
    edges_in_memory: int = MAX_EDGES_IN_MEMORY,
) -> DataFrame:
    """Return every ``node`` with its ``component`` (the lowest node in it) and the component's ``size``.

    Nodes are non-null strings or integers, and edges are treated as undirected. A task holds about
    ``edges_in_memory`` edges at a time, regardless of component size.
    """
    levels = []
    remaining_edges = edges.select(source, target)
    while not levels or not remaining_edges.isEmpty():
        contracted = _contract_graph(remaining_edges, len(levels), edges_in_memory)
        root_is_parent = col("root") == col("parent")
        levels.append(contracted.filter(root_is_parent).select("node", "parent"))
        remaining_edges = contracted.filter(~root_is_parent).select("root", "parent")

    labels = levels.pop()
    for level in reversed(levels):
        with_ancestor = lookup(level, labels.toDF("parent", "ancestor"), ["parent"])
        labels = materialize(
            with_ancestor.select("node", coalesce("ancestor", "parent").alias("parent"))
        )

    components = labels.groupBy("parent").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup(labels, components, ["parent"]).drop("parent")

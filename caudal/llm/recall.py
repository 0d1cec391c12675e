"""Measure the edge recall of an embedding index against brute-force search for a chosen set of vectors.

The index calibrates its probe count on a sample. Labels or vector dimensions that are underrepresented in that sample
may fall short of the target, so recall is reported per label.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, try_divide

from caudal.functions.values import sum_columns
from caudal.llm.inner_products import group_into_tiles
from caudal.llm.semantic_duplicates import COSINE_THRESHOLD, has_valid_label_and_vector
from caudal.llm.vectors import select_labelled_vectors, to_matrix
from caudal.operators.combine import lookup
from caudal.sources.storage import materialize

_COSINE_BATCH_SIZE = 2**22


def _count_true_edges(
    audited_df: DataFrame, vectors_df: DataFrame, threshold: float
) -> DataFrame:
    """Count each audited vector's ``true_links``. A task compares one bounded query block with one shard of a label."""

    def count_tile_edges(tile: pa.Table) -> pa.Table:
        vectors = to_matrix(tile["vector"]).astype(np.float64)
        ids = tile["vec_id"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        is_query = pc.is_valid(tile["asks"]).to_numpy()
        candidates = vectors[~is_query]
        query_indices = np.flatnonzero(is_query)
        edge_counts = []
        for batch in np.array_split(
            query_indices,
            1 + len(query_indices) * len(candidates) // _COSINE_BATCH_SIZE,
        ):
            cosines = (
                vectors[batch] @ candidates.T / (norms[batch, None] * norms[~is_query])
            )
            edge_counts.append(
                ((cosines >= threshold) & (ids[batch, None] != ids[~is_query])).sum(
                    axis=1
                )
            )
        return pa.table(
            {"vec_id": ids[query_indices], "true_links": np.concatenate(edge_counts)}
        )

    tiles = group_into_tiles(
        audited_df.withColumn("asks", lit(True)), vectors_df, same_label=True
    )
    return (
        tiles.applyInArrow(count_tile_edges, "vec_id bigint, true_links bigint")
        .groupBy("vec_id")
        .agg(*sum_columns("true_links"))
    )


def compute_edge_recall(
    embeddings: DataFrame,
    clusters: DataFrame,
    is_audited: Column,
    threshold: float = COSINE_THRESHOLD,
) -> DataFrame:
    """Return the ``audited`` vector count, ``true_links``, ``found_links`` and ``recall`` for each ``label``.

    ``clusters`` is the output of ``cluster_embeddings`` for the same embeddings and threshold, and supplies
    ``found_links``. ``is_audited`` is a predicate on ``vec_id`` and ``label``; each matching vector is compared with all
    vectors of the same label and dimension. Recall is null if there are no true edges.

    Ties, identical vectors, duplicate ids and extra columns are handled as in ``cluster_embeddings``. Rows with an
    invalid label or vector are not audited. Labels with no audited vectors are omitted, so empty input returns no rows.
    """
    valid_df = select_labelled_vectors(embeddings).filter(has_valid_label_and_vector())
    vectors_df = materialize(valid_df.withColumnRenamed("embedding", "vector"))
    audited_df = vectors_df.filter(is_audited)
    found_counts = clusters.select("vec_id", col("n_links").alias("found_links"))
    true_counts = lookup(
        audited_df.drop("vector"),
        _count_true_edges(audited_df, vectors_df, threshold),
        ["vec_id"],
    )
    edge_counts = lookup(true_counts, found_counts, ["vec_id"]).fillna(0, "found_links")
    totals = edge_counts.groupBy("label").agg(
        count("*").alias("audited"), *sum_columns("true_links", "found_links")
    )
    return totals.withColumn("recall", try_divide("found_links", "true_links"))

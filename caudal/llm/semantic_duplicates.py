"""Find near-duplicate embeddings with a product-quantised inverted file (IVF-PQ) index.

1. Identical vectors within a label are deduplicated into one *member*. The quantiser is fitted on a bounded sample of
   members and then encodes all of them.
2. Each label's inverted lists are partitioned into *shards*, whose number scales with the label's size. A member is
   indexed in the shard of its assigned list and queries the shards of the lists it probes. In a skewed shard, both
   sides are split into blocks and each pair of blocks forms a *tile*, so no list is ever truncated.
3. Each task computes approximate distances from a tile's queries to the codes in their probed lists. A member's stored
   quantisation error bounds the approximation error, so this filter has no false negatives. The few remaining
   candidate pairs are verified by exact cosine similarity.

A pair is missed only if neither vector probes the other's list.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from caudal.functions.values import null_to_false
from caudal.llm import batches
from caudal.llm.links import EDGE_SUMMARY_SCHEMA, summarise_edges, with_components
from caudal.llm.quantisation import DistanceTables, Quantiser
from caudal.llm.vectors import select_labelled_vectors, to_matrix, squared_norm
from caudal.operators.combine import lookup
from caudal.sources.schemas import to_ddl
from caudal.sources.storage import materialize

COSINE_THRESHOLD = 0.93

_BLOCKING_KEYS = ["label", "size"]
_QUERY_BATCH_SIZE = 512
_TOLERANCE = 1e-2
_ENCODED_FIELDS = {
    "lists": "array<int>",
    "codes": "binary",
    "coded_length": "float",
    "error": "float",
}


@dataclass(frozen=True)
class IndexSettings:
    """IVF-PQ settings. The quantiser is fitted on the driver from up to ``sample_rows`` vectors sampled by seeded hash.

    ``lists`` defaults to the square root of the largest label's size and is capped at 1/16 of the sample size. The probe
    count is calibrated to reach the target ``recall`` on the sample. Each task holds two blocks of at most roughly
    ``rows_per_block`` vectors each, or fewer if a block would exceed ``values_per_block`` vector components.
    """

    sample_rows: int = 16_384
    lists: int | None = None
    recall: float = 0.99
    rows_per_block: int = 4_096
    values_per_block: int = 2**22
    seed: int = 42


def has_valid_label_and_vector() -> Column:
    """Return a predicate for rows with a non-null label and a vector with a finite, non-zero norm."""
    return col("label").isNotNull() & null_to_false(
        log(squared_norm("embedding")) < math.inf
    )


def _fit_quantiser(
    members: DataFrame,
    group_sizes: DataFrame,
    threshold: float,
    settings: IndexSettings,
) -> Quantiser:
    """Fit the quantiser on a sample of vectors with the same dimension as the largest (label, dimension) group."""
    max_group_size, dim = group_sizes.agg(F.max(struct("members", "size"))).first()[0]
    same_dim_df = members.filter(col("size") == dim)
    sample_key = pmod(xxhash64(lit(settings.seed), "member"), lit(2**62)) / 2**62
    # Pre-filter so that each task does not send its own full top-k rows.
    prefiltered_df = same_dim_df.filter(
        sample_key <= (2 * settings.sample_rows + 100) / same_dim_df.count()
    )
    sample = (
        prefiltered_df.orderBy(sample_key)
        .limit(settings.sample_rows)
        .select("embedding")
        .toArrow()
    )
    return Quantiser.fit(
        to_matrix(sample[0]),
        settings.lists or math.isqrt(max_group_size),
        threshold,
        settings.recall,
    )


def _encode_vectors(members: DataFrame, quantiser: Broadcast) -> DataFrame:
    def encode_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for dim in batch["size"].unique():
                same_dim = batch.filter(pc.equal(batch["size"], dim))
                lists, codes, *code_stats = quantiser.value.encode(
                    to_matrix(same_dim["embedding"])
                )
                list_array = batches.to_list_array(
                    lists.ravel().astype(np.int32), np.full(len(lists), lists.shape[1])
                )
                encoded_cols = [
                    list_array,
                    [code.tobytes() for code in codes],
                    *code_stats,
                ]
                yield pa.record_batch(
                    [*same_dim.columns, *encoded_cols],
                    [*same_dim.column_names, *_ENCODED_FIELDS],
                )

    return members.mapInArrow(
        encode_batches, f"{members.schema.toDDL()}, {to_ddl(_ENCODED_FIELDS)}"
    )


def _tiles(
    index: DataFrame, group_sizes: DataFrame, settings: IndexSettings
) -> DataFrame:
    """Replicate each member to every tile in which it is a query (``asks``) or an indexed vector (``is_listed``)."""
    block_rows = least(
        lit(settings.rows_per_block), ceil(settings.values_per_block / col("size"))
    )
    shard_counts = group_sizes.filter(col("members") > 1).select(
        *_BLOCKING_KEYS, ceil(col("members") / block_rows).alias("shards")
    )
    probed_shards = array_distinct(
        transform("lists", lambda list_id: list_id % col("shards"))
    )
    sharded_df = lookup(index, shard_counts, _BLOCKING_KEYS, "inner")
    probes_df = sharded_df.select(
        *index.columns, posexplode(probed_shards).alias("visit", "shard")
    )
    is_primary_shard = col("visit") == 0
    block_counts = probes_df.groupBy(*_BLOCKING_KEYS, "shard").agg(
        ceil(count("*") / block_rows).alias("asking_blocks"),
        ceil(count_if(is_primary_shard) / block_rows).alias("listed_blocks"),
    )

    def block_id(count_col: str) -> Column:
        return pmod(xxhash64("member"), count_col)

    def all_block_ids(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    query_tiles = transform(
        all_block_ids("listed_blocks"),
        lambda block: array(block_id("asking_blocks"), block),
    )
    index_tiles = transform(
        all_block_ids("asking_blocks"),
        lambda block: array(block, block_id("listed_blocks")),
    )
    tile = explode(
        when(is_primary_shard, array_union(query_tiles, index_tiles)).otherwise(
            query_tiles
        )
    )
    joined_df = lookup(
        probes_df,
        materialize(block_counts.filter(col("listed_blocks") > 0)),
        [*_BLOCKING_KEYS, "shard"],
        "inner",
    )
    role_cols = {
        "asks": col("tile")[0] == block_id("asking_blocks"),
        "is_listed": is_primary_shard & (col("tile")[1] == block_id("listed_blocks")),
    }
    return (
        joined_df.withColumn("tile", tile)
        .withColumns(role_cols)
        .select(*index.columns, "shard", "tile", *role_cols)
    )


def _search_tile(
    tile: pa.Table, quantiser: Quantiser, threshold: float
) -> Iterator[pa.Table]:
    """Yield edge summaries for a tile. A pair found in both directions is counted only from its lower id."""
    vectors = to_matrix(tile["embedding"]).astype(np.float64)
    probe_lists = to_matrix(tile["lists"])
    ids = tile["member"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    assigned_list = probe_lists[:, 0]
    probe_mask = np.zeros((len(tile), len(quantiser.centres)), bool)
    np.put_along_axis(probe_mask, probe_lists, True, axis=1)
    codes = np.frombuffer(b"".join(tile["codes"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    decoded_sq_norms = tile["coded_length"].to_numpy()
    max_sq_distances = (
        math.sqrt(2 - 2 * threshold) + tile["error"].to_numpy() + _TOLERANCE
    ) ** 2

    query_rows, indexed_rows = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("asks", "is_listed")
    )
    inverted_lists = {
        list_id: indexed_rows[assigned_list[indexed_rows] == list_id]
        for list_id in np.unique(assigned_list[indexed_rows])
    }
    for batch in np.split(
        query_rows, range(_QUERY_BATCH_SIZE, len(query_rows), _QUERY_BATCH_SIZE)
    ):
        tables = DistanceTables(quantiser, vectors[batch])
        is_candidate = np.zeros((len(batch), len(tile)), bool)
        for list_id, members in inverted_lists.items():
            query_indices = np.flatnonzero(probe_mask[batch, list_id])
            distances = tables.squared(
                query_indices, list_id, codes[members], decoded_sq_norms[members]
            )
            is_candidate[np.ix_(query_indices, members)] = (
                distances <= max_sq_distances[members]
            )
        is_candidate[np.arange(len(batch)), batch] = False

        has_candidates = is_candidate.any(axis=1)
        dst = np.flatnonzero(is_candidate.any(axis=0))
        src = batch[has_candidates]
        is_canonical = (ids[src, None] < ids[dst]) | ~probe_mask[
            np.ix_(dst, assigned_list[src])
        ].T
        cosines = vectors[src] @ vectors[dst].T / (norms[src, None] * norms[dst])
        rows, columns = np.nonzero(
            is_candidate[np.ix_(has_candidates, dst)]
            & is_canonical
            & (cosines >= threshold)
        )
        yield summarise_edges(tile, src[rows], dst[columns])


def _find_edges(
    members: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    group_sizes = materialize(
        members.groupBy(*_BLOCKING_KEYS).agg(count("*").alias("members"))
    )
    quantiser = members.sparkSession.sparkContext.broadcast(
        _fit_quantiser(members, group_sizes, threshold, settings)
    )
    tiles = _tiles(
        materialize(_encode_vectors(members, quantiser)), group_sizes, settings
    )

    def search(tile: pa.Table) -> pa.Table:
        return pa.concat_tables(_search_tile(tile, quantiser.value, threshold))

    return materialize(
        tiles.groupBy(*_BLOCKING_KEYS, "shard", "tile").applyInArrow(
            search, EDGE_SUMMARY_SCHEMA
        )
    )


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per vector.

    ``embeddings`` must have ``vec_id``, ``label`` and ``embedding``; other columns are ignored. Two vectors with the same
    label and dimension share an edge if the index returns them as candidates and their cosine similarity, computed in
    double precision over all dimensions, is at least ``threshold``. The threshold is inclusive and there are no false
    positives. ``component_id`` is the lowest id in the connected component, and only that vector is ``kept``.

    Identical vectors are always connected, regardless of their number. A vector has no edges if its label is null, or
    if it is null, empty or zero, or contains a null or non-finite value. Rows are deduplicated by id, keeping the last
    when ordered by label and vector, and rows with a null id are dropped. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    dedup_key = struct(
        "label",
        xxhash64("embedding").alias("hash"),
        xxhash64("label", "embedding").alias("check"),
    )
    keyed_df = select_labelled_vectors(embeddings).withColumn(
        "key", when(has_valid_label_and_vector(), dedup_key)
    )
    duplicate_groups = keyed_df.dropna(subset="key").groupBy(
        "key", "label", "embedding", size("embedding").alias("size")
    )
    members = materialize(
        duplicate_groups.agg(
            F.min("vec_id").alias("member"), count("*").alias("copies")
        )
    )
    if members.isEmpty():
        clustered_df = keyed_df.withColumns(
            dict.fromkeys(["n_links", "component_id"], lit(None).cast("long"))
        )
    else:
        edges = _find_edges(members.drop("key"), threshold, settings)
        components = with_components(members.select("key", "member", "copies"), edges)
        clustered_df = lookup(keyed_df, components, ["key"])
    component_id = coalesce("component_id", "vec_id")
    output_cols = {
        "n_links": zeroifnull("n_links"),
        "component_id": component_id,
        "kept": col("vec_id") == component_id,
    }
    return clustered_df.withColumns(output_cols).select("vec_id", *output_cols)

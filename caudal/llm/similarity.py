"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Two sets can only reach the threshold if their prefixes (the rarest few shingles of each) overlap. Documents with the
same prefix and size pass or fail that filter together, so they are collapsed into one group. The filter runs on group
pairs, and only the candidates that pass are expanded into members and verified (Bouros, Ge and Mamoulis,
"Spatio-textual similarity joins", 2012).

Thousands of near-duplicates produce millions of pairs, so pairs are never materialized as rows:

1. Documents with identical sets are deduplicated into a *member*. Members with the same prefix and size form a *group*.
2. Groups with the same most frequent prefix shingle form a *family*, which is partitioned into bounded-size *blocks*.
3. Two blocks from families with overlapping prefixes form a *tile*. Any two members are compared in at most one tile.
4. A task filters a tile's group pairs and verifies their members. It returns one row per member, with its edge count
   and a single edge that preserves connectivity with its matches.

A multi-block family has a *base*, its most representative member, and the other members are shuffled as small deltas
against it. Members that match their base are *attached*. They are already connected, so unless edge counts are needed,
they go into separate blocks that are not compared with each other, keeping the work linear in the near-duplicate count.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from caudal.functions.values import null_to_false
from caudal.llm import batches
from caudal.llm.corpus import deduplicate_by_id
from caudal.llm.expressions import null_to_empty
from caudal.llm.links import EDGE_SUMMARY_SCHEMA, summarise_edges, with_components
from caudal.llm.shelves import IndexedRowStore
from caudal.llm.shingles import build_ranked_shingle_sets
from caudal.operators.combine import lookup, union_by_name
from caudal.sources.storage import materialize

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
MEMBERS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 2**18

_COLUMN_BATCH_SIZE = 4_096
_SUBFAMILY_KEYS = ["family", "attached"]


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute pairwise intersection sizes of two lists of sets by multiplying incidence matrices in column batches."""
    sides = [
        (
            len(sets),
            pc.list_parent_indices(sets).to_numpy(),
            pc.list_flatten(sets).to_numpy(),
        )
        for sets in (left, right)
    ]
    common_ranks = np.intersect1d(*(ranks for _, _, ranks in sides))

    def build_incidence_matrix(
        columns: np.ndarray, n_rows: int, rows: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        column_idx = np.searchsorted(columns[:-1], ranks)
        is_present = columns[column_idx] == ranks
        matrix = np.zeros((n_rows, len(columns)), np.float32)
        matrix[rows[is_present], column_idx[is_present]] = 1
        return matrix

    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_ranks), _COLUMN_BATCH_SIZE):
        left_matrix, right_matrix = (
            build_incidence_matrix(
                common_ranks[start : start + _COLUMN_BATCH_SIZE], *side
            )
            for side in sides
        )
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return sizes


def _filter_candidates(
    left: pa.Table, right: pa.Table, threshold: Fraction
) -> np.ndarray:
    """Apply the prefix and size filters to group pairs, and expand the result to a mask over member pairs."""
    (_, left_first_idx, left_group_idx), (_, right_first_idx, right_group_idx) = (
        np.unique(side["group"].to_numpy(), return_index=True, return_inverse=True)
        for side in (left, right)
    )
    left_sizes = left["size"].to_numpy()[left_first_idx, None]
    right_sizes = right["size"].to_numpy()[right_first_idx]
    passes_size_filter = (
        np.minimum(left_sizes, right_sizes) * threshold.denominator
        >= np.maximum(left_sizes, right_sizes) * threshold.numerator
    )
    passes_prefix_filter = (
        _intersection_sizes(
            left["prefix"].take(left_first_idx), right["prefix"].take(right_first_idx)
        )
        > 0
    )
    return (passes_size_filter & passes_prefix_filter)[
        np.ix_(left_group_idx, right_group_idx)
    ]


def _restore_shingle_sets(tile: pa.Table) -> pa.Table:
    """Return a tile's members with their ``shared`` shingles and ``prefix``, decoding any deltas in ``sent``."""
    members = tile.filter(pc.is_valid(tile["member"]))
    bases = tile.filter(pc.is_null(tile["member"]))
    parts = members["sent"], bases["sent"].take(
        pc.index_in(members["family"], bases["family"].combine_chunks())
    )
    member_idx = np.concatenate(
        [pc.list_parent_indices(part.combine_chunks()).to_numpy() for part in parts]
    )
    ranks = np.concatenate([pc.list_flatten(part).to_numpy() for part in parts])
    if len(bases):
        order = np.lexsort((ranks, member_idx))
        run_starts = batches.find_run_starts(member_idx[order], ranks[order])
        symmetric_diff_idx = order[
            run_starts[np.diff(run_starts, append=len(order)) == 1]
        ]
        member_idx = member_idx[symmetric_diff_idx]
        ranks = ranks[symmetric_diff_idx]
    sizes = np.bincount(member_idx, minlength=len(members))
    prefix_sizes = members["prefix_size"].to_numpy()
    prefix = batches.to_list_array(
        ranks[batches.segment_positions(sizes) < prefix_sizes[member_idx]], prefix_sizes
    )
    shared = batches.to_list_array(ranks, sizes)
    return (
        members.drop_columns("sent")
        .append_column("shared", shared)
        .append_column("prefix", prefix)
    )


def _find_similar_pairs(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of every pair in a tile that meets the threshold."""
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    if len(tile) < 2 or not len(left) or not len(right):
        return left[:0], right[:0]
    is_candidate = _filter_candidates(tile.take(left), tile.take(right), threshold)
    if np.array_equal(left, right):
        is_candidate = np.triu(is_candidate, 1)
    rows = is_candidate.any(axis=1)
    columns = is_candidate.any(axis=0)
    left = left[rows]
    right = right[columns]
    is_candidate = is_candidate[np.ix_(rows, columns)]

    sizes = tile["size"].to_numpy()
    intersection = _intersection_sizes(
        tile["shared"].take(left), tile["shared"].take(right)
    )
    union = sizes[left, None] + sizes[right] - intersection
    rows, columns = np.nonzero(
        is_candidate
        & (intersection * threshold.denominator >= union * threshold.numerator)
    )
    return left[rows], right[columns]


def _set_key() -> Column:
    """Build the deduplication key of a shingle set. A document with an unshared shingle cannot have a duplicate."""
    all_shared = size("shared") == col("size")
    return struct(
        xxhash64("shared"), xxhash64("size", "shared"), when(~all_shared, col("doc_id"))
    )


def _deduplicate_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per distinct set, with its lowest id as ``member``, plus ``copies``, ``prefix`` and ``group``.

    A match must share at least ``threshold`` of the set, so the prefix is the shortest one whose suffix cannot supply
    that overlap alone. Unshared shingles rank first and count towards the prefix length, but are not stored.
    """
    min_overlap = expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )
    n_shared = size("shared")
    prefix = F.slice("shared", 1, (n_shared - min_overlap + 1).cast("int"))
    return (
        sets.groupBy(
            _set_key().alias("set_key"),
            "size",
            n_shared.alias("n_shared"),
            prefix.alias("prefix"),
        )
        .agg(F.min("doc_id").alias("member"), count("*").alias("copies"))
        .withColumn("group", xxhash64("size", "prefix"))
    )


def _build_postings(members: DataFrame) -> DataFrame:
    """Return a row per group and prefix ``rank``, for ranks in the prefixes of at least two members (``holders``)."""
    groups = members.groupBy("group", "size", "n_shared", "prefix").agg(
        count("*").alias("members")
    )
    postings = groups.select("*", posexplode("prefix").alias("position", "rank")).drop(
        "prefix"
    )
    rank_counts = (
        postings.groupBy("rank")
        .agg(F.sum("members").alias("holders"))
        .filter(col("holders") > 1)
    )
    suffix_size = (col("n_shared") - col("position")).alias("rest")
    return lookup(
        postings.select("group", "size", "rank", suffix_size),
        rank_counts,
        ["rank"],
        "inner",
    )


def _assign_families(postings: DataFrame) -> DataFrame:
    """Assign each ``group`` to a ``family``, identified by the group's most frequent prefix shingle."""
    return postings.groupBy("group").agg(
        F.max(struct("holders", "rank"))["rank"].alias("family")
    )


def _candidate_family_pairs(
    postings: DataFrame, families: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each ``family`` with every ``partner`` family, including itself, that may contain a match.

    Pairs must pass the size filter and the positional filter: enough shingles must remain from the first common one
    to reach the required overlap.
    """
    bounds = (
        lookup(postings, families, ["group"], "inner")
        .groupBy("rank", "family")
        .agg(
            struct(
                F.min("size").alias("least"),
                F.max("size").alias("most"),
                F.max("rest").alias("rest"),
            )
        )
    )
    joined = lookup(
        bounds.toDF("rank", "family", "own"),
        bounds.toDF("rank", "partner", "other"),
        ["rank"],
        "inner",
    )
    left, right = col("own"), col("other")
    numerator = threshold.numerator
    denominator = threshold.denominator
    passes_size_filter = (
        least(left["most"], right["most"]) * denominator
        >= greatest(left["least"], right["least"]) * numerator
    )
    max_overlap = least(left["rest"], right["rest"]).cast("long")
    passes_positional_filter = (
        max_overlap * (numerator + denominator)
        >= (left["least"] + right["least"]) * numerator
    )
    return (
        joined.filter(passes_size_filter & passes_positional_filter)
        .select("family", "partner")
        .distinct()
    )


def _count_blocks() -> Column:
    """Build an aggregate expression for the number of blocks needed to hold the members."""
    block_fraction = least(
        greatest(col("n_shared") / SHINGLES_PER_BLOCK, lit(1 / MEMBERS_PER_BLOCK)),
        lit(0.5),
    )
    return (
        ceil(F.sum(block_fraction.cast("decimal(12,11)"))).cast("long").alias("blocks")
    )


def _is_same_or_similar(left: Column, right: Column, threshold: Fraction) -> Column:
    intersection = size(array_intersect(left["shared"], right["shared"])).cast("long")
    is_similar = (
        intersection * threshold.denominator
        >= (left["size"] + right["size"] - intersection) * threshold.numerator
    )
    return (left["member"] == right["member"]) | is_similar


def _delta_encode_members(
    family_members: DataFrame, sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return the ``base`` of each multi-block family, and its members with ``difference`` and ``attached_to``."""
    large_families = (
        family_members.groupBy("family").agg(_count_blocks()).filter(col("blocks") > 1)
    )
    member_set = struct("member", "size", "shared")
    with_sets = materialize(
        lookup(
            materialize(
                lookup(family_members, large_families, ["family"], "left_semi")
            ),
            sets,
            ["member"],
            "inner",
        )
    )
    base_priority = struct("copies", col("n_shared") - col("size"), "member")
    bases = materialize(
        with_sets.groupBy("family").agg(max_by(member_set, base_priority).alias("base"))
    )
    deltas = lookup(with_sets, bases, ["family"], "inner").select(
        "member",
        concat(
            array_except("shared", "base.shared"), array_except("base.shared", "shared")
        ).alias("difference"),
        when(
            _is_same_or_similar(member_set, col("base"), threshold), col("base.member")
        ).alias("attached_to"),
    )
    return bases, materialize(deltas)


def _match_family_bases(
    pairs: DataFrame, bases: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each ``family`` and ``partner`` with equal or similar bases, whose ids become ``member`` and ``root``."""
    joined = lookup(
        lookup(pairs, bases, ["family"], "inner"),
        bases.toDF("partner", "other"),
        ["partner"],
        "inner",
    )
    matched = joined.filter(_is_same_or_similar(col("base"), col("other"), threshold))
    return matched.select(
        "family",
        "partner",
        col("base.member").alias("member"),
        col("other.member").alias("root"),
    )


def _tiles(seated: DataFrame, bases: DataFrame, pairs: DataFrame) -> DataFrame:
    """Replicate each member and base to every tile of its block.

    Attached members of ``connected`` families are not compared with each other.
    """
    subfamilies = materialize(seated.groupBy(*_SUBFAMILY_KEYS).agg(_count_blocks()))
    members = lookup(seated, subfamilies, _SUBFAMILY_KEYS, "inner").withColumn(
        "block", pmod(xxhash64("member"), "blocks")
    )
    block_ids = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    base_shingles = col("base.shared").alias("difference")
    base_rows = lookup(subfamilies, bases, ["family"], "inner").select(
        *_SUBFAMILY_KEYS, block_ids, base_shingles
    )

    partners = lookup(
        pairs,
        subfamilies.toDF("partner", "partner_attached", "partner_blocks"),
        ["partner"],
        "inner",
    )
    paired = lookup(union_by_name([members, base_rows]), partners, ["family"], "inner")
    to_compare = paired.filter(
        ~null_to_false(col("connected") & col("attached") & col("partner_attached"))
    )
    block_key = array("family", col("attached").cast("long"), "block")
    partner_key = array(
        "partner", col("partner_attached").cast("long"), "partner_block"
    )
    return to_compare.withColumn(
        "partner_block", explode(sequence(lit(0), col("partner_blocks") - 1))
    ).select(
        concat(least(block_key, partner_key), greatest(block_key, partner_key)).alias(
            "tile"
        ),
        (block_key <= partner_key).alias("is_left"),
        (block_key >= partner_key).alias("is_right"),
        *["family", "member", "copies", "size", "group", "prefix_size", "difference"],
    )


def _find_edges(
    members: DataFrame, sets: DataFrame, threshold: Fraction, all_edges: bool
) -> DataFrame:
    """Summarise all similarity edges or, without ``all_edges``, enough of them to give the same components.

    Full shingle sets are joined in last to minimise shuffle volume.
    """
    postings = materialize(_build_postings(members))
    families = materialize(_assign_families(postings))
    member_metadata = members.withColumn("prefix_size", size("prefix")).drop(
        "set_key", "prefix"
    )
    family_members = materialize(lookup(member_metadata, families, ["group"], "inner"))
    bases, deltas = _delta_encode_members(family_members, sets, threshold)
    pairs = materialize(_candidate_family_pairs(postings, families, threshold))
    base_edges = materialize(_match_family_bases(pairs, bases, threshold))

    is_attached = lit(not all_edges) & col("attached_to").isNotNull()
    subfamily_members = lookup(family_members, deltas, ["member"]).withColumn(
        "attached", is_attached
    )
    connected_pairs = base_edges.select(
        "family", "partner", lit(True).alias("connected")
    )
    tiles = _tiles(
        subfamily_members, bases, lookup(pairs, connected_pairs, ["family", "partner"])
    )
    needs_full_set = col("difference").isNull()
    tile_inputs = [
        lookup(
            tiles.filter(needs_full_set).drop("difference"),
            sets.withColumnRenamed("shared", "sent"),
            ["member"],
            "inner",
        ),
        tiles.filter(~needs_full_set).withColumnRenamed("difference", "sent"),
    ]

    def verify_tile(encoded_tile: pa.Table) -> pa.Table:
        tile = _restore_shingle_sets(encoded_tile)
        return summarise_edges(tile, *_find_similar_pairs(tile, threshold))

    attachment_edges = deltas.select(
        "member", col("attached_to").alias("root")
    ).dropna()
    return union_by_name(
        [
            union_by_name(tile_inputs)
            .groupBy("tile")
            .applyInArrow(verify_tile, EDGE_SUMMARY_SCHEMA),
            attachment_edges,
            base_edges.select("member", "root"),
        ]
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    count_links: bool = True,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and, with ``count_links``, ``n_links``.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, with A-Z lowercased. A shorter
    document has a single shingle of all its words. Shingles are compared by 63-bit hash. Two documents share an edge
    if the Jaccard similarity of their sets is at least ``threshold``, evaluated in integer arithmetic so that ties
    match. ``component_id`` is the lowest id in the connected component, and ``n_links`` is the document's edge count.

    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated. Rows are deduplicated
    by id, keeping the text that sorts last, and rows with a null id are dropped. Other columns are ignored, and empty
    input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    ).dropna(subset="doc_id")
    sets = build_ranked_shingle_sets(
        deduplicate_by_id(texts), shingle_words, exact_threshold
    )
    is_candidate = size("shared") > 0
    members = materialize(_deduplicate_sets(sets.filter(is_candidate), exact_threshold))
    shared_sets = sets.filter(is_candidate).select(
        col("doc_id").alias("member"), "shared"
    )
    edges = materialize(_find_edges(members, shared_sets, exact_threshold, count_links))

    components = with_components(members.select("set_key", "member", "copies"), edges)
    clustered = lookup(
        sets.filter(is_candidate).select("doc_id", "size", _set_key().alias("set_key")),
        components,
        ["set_key"],
    )
    result = union_by_name(
        [clustered, sets.filter(~is_candidate).select("doc_id", "size")]
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Keep the lowest-id document of each component, with all its columns. Rows with a null id are all kept."""
    components = cluster_near_duplicates(
        docs, shingle_words, threshold, count_links=False
    )
    duplicates = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id", lit(0).alias("copies")
    )
    row_store = IndexedRowStore(deduplicate_by_id(docs), "doc_id")
    return row_store.emit(
        lookup(row_store.index, duplicates, ["doc_id"]).fillna(1, "copies")
    )

"""Mine hard negatives for contrastive training.

A negative is most informative when it scores almost as high as its paired positive. One that scores higher is often a
mislabelled positive, so each positive's negatives are the top-scoring candidates in a band just below its score.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    struct,
    transform,
)

from caudal.llm.inner_products import SCORE_LIMIT, top_k_inner_products
from caudal.llm.vectors import select_labelled_vectors, squared_norm
from caudal.operators.combine import lookup
from caudal.sources.storage import materialize


@dataclass(frozen=True)
class MiningConfig:
    """Hard negative mining settings: up to ``positives`` per anchor and up to ``negatives`` per positive.

    A negative must score between ``lowest_percent`` and 100 percent of its positive's score. Vectors are quantized by
    multiplying by ``scale`` and rounding down, so scores are integers and ties are the same on every machine.
    """

    positives: int = 5
    negatives: int = 5
    lowest_percent: int = 80
    scale: int = 256

    def __post_init__(self):
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.lowest_percent <= 100
        ):
            raise ValueError(
                "the counts and the scale must be at least 1, and the percentage from 0 to 100"
            )


def _to_integer_vectors(df: DataFrame, scale: int) -> DataFrame:
    valid_df = df.filter(
        col("label").isNotNull()
        & (squared_norm("embedding") * scale**2 < SCORE_LIMIT / 2)
    )
    vector = transform(
        "embedding", lambda x: floor(x.cast("double") * scale).cast("int")
    )
    return valid_df.select("vec_id", "label", vector.alias("vector"))


def _score_band(lower: Column, upper: Column) -> Column:
    return struct(lower.cast("long").alias("lowest"), upper.alias("highest"))


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    ``embeddings`` requires ``vec_id``, ``label`` and ``embedding``; other columns are ignored. ``is_anchor`` is a
    predicate on the first two. A row's score is its inner product with the anchor. Positives are the top-scoring other
    rows with the anchor's label, and negatives have a different label. The search is exact and covers all rows. Ties
    go to the lower id, and band bounds are inclusive. A positive that scores below 0 gets no negatives unless its band
    collapses to that single score, and an anchor without positives or negatives produces no rows.

    Rows with a null id, label or vector are excluded, as are vectors with a null or non-finite component or a norm so
    large that a score could overflow 64 bits. Vectors are never truncated and are compared only with vectors of the
    same dimension; empty and zero vectors score 0. Rows are deduplicated by id, keeping the last by label and vector,
    while identical vectors with different ids each count. Empty input returns no rows.
    """
    vectors = materialize(
        _to_integer_vectors(select_labelled_vectors(embeddings), config.scale)
    )
    anchors = vectors.filter(is_anchor)
    full_range = array(_score_band(lit(-SCORE_LIMIT), lit(SCORE_LIMIT)))
    top_matches = top_k_inner_products(
        anchors.withColumn("bands", full_range),
        vectors,
        config.positives,
        same_label=True,
    )
    positives = materialize(
        top_matches.select(
            "anchor_id", (col("rank") - 1).alias("band"), "vec_id", "score"
        )
    )

    def to_negative_band(positive: Column) -> Column:
        return _score_band(
            ceil(positive["score"].cast("decimal(20,0)") * config.lowest_percent / 100),
            positive["score"],
        )

    sorted_positives = sort_array(collect_list(struct("band", "score")))
    bands = positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        transform(sorted_positives, to_negative_band).alias("bands")
    )
    queries = materialize(lookup(anchors, bands, ["vec_id"], "inner"))
    negatives = top_k_inner_products(
        queries, vectors, config.negatives, same_label=False
    )
    renamed_positives = positives.toDF(
        "anchor_id", "band", "positive_id", "positive_score"
    )
    triplets = lookup(negatives, renamed_positives, ["anchor_id", "band"])
    return triplets.withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )

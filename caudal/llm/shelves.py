"""Filter or replicate documents without shuffling their text.

The table of per-document decisions grows with the corpus, so at scale a plain join would shuffle all the text. Instead,
each task writes its documents in input order to a table bucketed by ``shelf``, the id of a chunk of consecutive rows.
Decisions are aggregated into one row per chunk, so only the decisions are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    collect_list,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    sort_array,
    struct,
)

from caudal.session import SHUFFLE_PARTITIONS
from caudal.sources.storage import materialize_bucketed

# A chunk holds at most 16,384 rows, which bounds the size of an aggregated decision row and gives files of tens of MB.
SHELF_BITS = 14
MAX_BUCKETS = 100_000


class IndexedRowStore:
    """A bucketed row store. ``index`` holds each row's unique ``address`` and its ``index_cols``, computed once."""

    def __init__(self, df: DataFrame, *index_cols: Column | str):
        self._buckets = min(
            int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), MAX_BUCKETS
        )
        indexed_df = df.select(
            struct("*").alias("row"),
            *index_cols,
            monotonically_increasing_id().alias("address"),
        )
        chunked_df = indexed_df.withColumn("shelf", shiftright("address", SHELF_BITS))
        self._stored = materialize_bucketed(chunked_df, "shelf", self._buckets)
        self.index = self._stored.drop("row", "shelf")

    def emit(self, decisions: DataFrame) -> DataFrame:
        """Return each row unchanged, repeated ``copies`` times. ``decisions`` must give ``copies`` for every ``address``."""
        copies_by_chunk = (
            decisions.select(
                "address", "copies", shiftright("address", SHELF_BITS).alias("shelf")
            )
            .repartition(self._buckets, "shelf")
            .groupBy("shelf")
            .agg(
                sort_array(collect_list(struct("address", "copies")))["copies"].alias(
                    "copies"
                )
            )
        )
        num_copies = get(
            "copies", pmod("address", lit(2**SHELF_BITS)).cast("int")
        ).cast("int")
        joined_df = self._stored.join(copies_by_chunk.hint("shuffle_hash"), "shelf")
        return joined_df.select(
            "row", explode(array_repeat(lit(0), num_copies))
        ).select("row.*")

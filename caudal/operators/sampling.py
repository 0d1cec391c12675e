"""Top-N selection, exact-size random sampling and random parent assignment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from caudal.functions.draws import RandomColumnGenerator
from caudal.operators.combine import lookup
from caudal.operators.numbering import with_row_number
from caudal.sources.storage import materialize

MAX_TOP_N_ROWS = 1_000_000


def top_n_rows(df: DataFrame, order: Sequence[str], n: int, rank_col: str) -> DataFrame:
    """Return the first ``n`` rows, ranked from 1. Each task keeps a heap of size ``n``, avoiding a global sort.

    The results are merged in one task, so ``n`` above ``MAX_TOP_N_ROWS`` is an error. Use ``with_row_number`` instead.
    """
    if n > MAX_TOP_N_ROWS:
        raise ValueError(
            f"at most {MAX_TOP_N_ROWS} leading rows can be picked, not {n}"
        )
    sortable_row = struct(*order, struct(*df.columns).alias("row"))
    top_df = (
        df.orderBy(*order)
        .limit(n)
        .agg(sort_array(collect_list(sortable_row)).alias("entries"))
    )
    return top_df.select(posexplode("entries")).select(
        "col.row.*", (col("pos") + 1).alias(rank_col)
    )


def first_keys(df: DataFrame, key: str, n: int, order: str = "row_id") -> DataFrame:
    """Return the first ``n`` distinct non-null keys by first occurrence, with ``first_<order>`` and ``place``."""
    first_seen_col = f"first_{order}"
    first_seen_df = (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(order).alias(first_seen_col))
    )
    return top_n_rows(first_seen_df, [first_seen_col], n, "place")


def exact_sample(
    df: DataFrame, n: int, seed: int, purpose: str, key: str = "row_id"
) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or return all rows if there are fewer.

    ``draw_no`` numbers the rows from 1. Samples with different ``purpose`` values are independent.
    """
    randomised_df = df.withColumn(
        "_ticket", RandomColumnGenerator(seed, "sample", key).bits(purpose)
    )
    return top_n_rows(randomised_df, ["_ticket", key], n, "draw_no").drop("_ticket")


class CandidatePools:
    """Pools of candidate parents by ``group``, from which each row samples a parent in its own group.

    Candidates are indexed by group and ``order``, so each pool is a contiguous index range. A row samples
    an index and gets its parent through an equi-join on it, so no pool is ever collected into one task.
    Candidates with a null group form the fallback pool for rows that have no matching pool.
    """

    def __init__(self, candidates_df: DataFrame, group: str, order: str):
        indexed_df = materialize(
            with_row_number(candidates_df, "_seat", [group, order])
        )
        ranges_df = indexed_df.groupBy(group).agg(
            F.min("_seat").alias("_first_seat"), count("*").alias("pool_size")
        )
        self._group = group
        self._seats = indexed_df.drop(group, order)
        self._ranges = materialize(ranges_df)

    def locate(self, df: DataFrame) -> DataFrame:
        """Look up each row's pool and add its ``pool_size``. Rows may be replicated before calling ``draw``."""
        fallback_size = (
            self._ranges.filter(col(self._group).isNull()).select("pool_size").scalar()
        )
        # Nulls sort first, so the fallback pool starts at index 1.
        return lookup(df, self._ranges, [self._group]).withColumns(
            {
                "pool_size": coalesce("pool_size", fallback_size, lit(0)),
                "_first_seat": coalesce("_first_seat", lit(1)),
            }
        )

    def draw(self, located_df: DataFrame, uniform: Column) -> DataFrame:
        """Add the columns of the candidate selected by ``uniform`` in [0, 1), or nulls if the pool is empty."""
        pool_size = col("pool_size")
        sampled_index = when(
            pool_size > 0, col("_first_seat") + floor(uniform * pool_size)
        )
        return lookup(
            located_df.withColumn("_seat", sampled_index), self._seats, ["_seat"]
        ).drop("_seat", "_first_seat")

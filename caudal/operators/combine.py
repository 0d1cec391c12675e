"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key, usually one.

    No broadcast hint is applied. Spark broadcasts ``table`` if it is small enough and otherwise
    shuffles both sides, in which case adaptive query execution splits a hot key across tasks.

    Skew splitting only works if the join has its own shuffles. Plain equality would reuse the
    partitioning of the step that deduplicated ``table`` and leave the hot key in a single task.
    Null-safe equality partitions on different expressions, so it is used even where nulls must not match.
    """
    if not nulls_match:
        table = reduce(DataFrame.where, [col(key).isNotNull() for key in on], table)
    key_aliases = {key: f"_other_{key}" for key in on}
    join_condition = [col(key).eqNullSafe(col(key_aliases[key])) for key in on]
    return facts.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from caudal.operators.combine import lookup
from caudal.operators.numbering import with_row_number
from caudal.sources.storage import materialize


def with_group_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    id_col: str,
    probabilities: Mapping[str, float],
    size_col: str,
) -> DataFrame:
    """Add each group's row count as ``size_col`` and its linearly interpolated quantiles, named by ``probabilities``.

    Spark's exact ``percentile`` holds a whole group in one task's memory. Here the rows are ranked
    across tasks and each quantile is interpolated between the two nearest ranks. ``value_col`` must not
    be null, and ``id_col`` must be unique within a group.
    """
    ranked = with_row_number(df, "_rank", [value_col, id_col], by, size_col)

    def quantile(probability: float) -> Column:
        distance = F.abs((col(size_col) - 1) * probability + 1 - col("_rank"))
        return F.sum(when(distance < 1, (1 - distance) * col(value_col)))

    quantiles = ranked.groupBy(*by).agg(
        *[quantile(p).alias(name) for name, p in probabilities.items()]
    )
    return lookup(ranked.drop("_rank"), materialize(quantiles), by, nulls_match=True)

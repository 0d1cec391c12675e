"""Running aggregates over groups that are too large to sort in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from caudal.operators.combine import union_by_name
from caudal.sources.storage import materialize


def running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    aggregations: Mapping[str, Callable[[str], Column]],
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Replace each column in ``aggregations`` with its running aggregate per group. Null keys form their own group.

    Each aggregate must be able to merge its own partial results, like ``F.sum``, ``F.min`` and ``F.max``. The current
    row is included only if ``inclusive`` is true, and ``order_by`` must not have ties.

    Rows are range-partitioned evenly, splitting large groups, and materialized so that executor loss cannot change the
    partition boundaries. A carry-in row holding the aggregate of all preceding partitions is then prepended to each.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    totals_df = partitioned_df.groupBy(*group_cols, "_slice").agg(
        *[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()]
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_df = totals_df.withColumns(
        {
            name: agg_fn(name).over(preceding_window)
            for name, agg_fn in aggregations.items()
        }
    )
    partition_window = Window.partitionBy(*group_cols, "_slice").orderBy(
        desc("_carried"), *order_by
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    return (
        union_by_name([partitioned_df, carry_in_df.withColumn("_carried", lit(True))])
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in aggregations.items()
            }
        )
        .filter(col("_carried").isNull())
        .drop("_slice", "_carried")
    )

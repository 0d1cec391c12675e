"""Gap-free row numbering for tables and groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from caudal.operators.combine import lookup
from caudal.session import get_parallelism
from caudal.sources.storage import materialize

RESERVATION_BUCKETS = 65_536
ROWS_PER_CHUNK = 16_384


def _exclusive_cumsum(count_col: str, window: WindowSpec) -> Column:
    return F.sum(count_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col(count_col)


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    size_col: str | None = None,
) -> DataFrame:
    """Number the rows from 1 in ``order_by`` order, within each ``by`` group if given; null keys form a group.

    The rows are sorted into evenly sized range partitions, which split large groups, and materialized so
    that executor loss cannot move a row to another partition. A row's number is its position in its
    partition plus its group's row count in earlier partitions. ``order_by`` must have no ties. If
    ``size_col`` is given, a column of that name holds the group's row count.
    """
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    indexed = materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy("_slice", *by).agg(
        F.min("_position").alias("start"), F.count("*").alias("rows")
    )
    group_window = Window.partitionBy(*by)
    offsets = partition_stats.select(
        "_slice",
        *by,
        (
            _exclusive_cumsum("rows", group_window.orderBy("_slice")) - col("start") + 1
        ).alias("_shift"),
        *([F.sum("rows").over(group_window).alias(size_col)] if size_col else []),
    )
    # Without groups there is one offset per shuffle partition, which is always small enough to broadcast.
    offsets = materialize(offsets) if by else broadcast(offsets)
    with_offsets = lookup(indexed, offsets, ["_slice", *by], nulls_match=True)
    return with_offsets.withColumn(output_col, col("_position") + col("_shift")).drop(
        "_slice", "_position", "_shift"
    )


def reserve_id_ranges(
    df: DataFrame, offset_col: str, key: str, count: Column, **precomputed_cols: Column
) -> DataFrame:
    """Reserve a range of ``count`` ids for each row, starting just after the value added as ``offset_col``.

    Together the ranges run from 1 without gaps. They are ordered by a hash of the unique ``key``, so they
    don't depend on partitioning, and the returned rows are spread across all tasks, ready to be exploded.
    Pass expensive columns that ``count`` depends on as ``precomputed_cols`` to compute and materialize them once.
    """
    num_partitions = get_parallelism(df.sparkSession)
    with_counts = materialize(
        df.withColumn("_bucket", pmod(xxhash64(key), lit(RESERVATION_BUCKETS)))
        .repartition(num_partitions, "_bucket")
        .select("*", *[column.alias(name) for name, column in precomputed_cols.items()])
        .withColumn("_count", count)
    )
    # One row per bucket, so at most RESERVATION_BUCKETS rows are sorted and broadcast.
    bucket_offsets = (
        with_counts.groupBy("_bucket")
        .agg(F.sum("_count").alias("_count"))
        .select(
            "_bucket",
            _exclusive_cumsum("_count", Window.orderBy("_bucket")).alias("_start"),
        )
    )
    return (
        with_counts.repartition(num_partitions, "_bucket")
        .withColumn(
            offset_col,
            _exclusive_cumsum("_count", Window.partitionBy("_bucket").orderBy(key)),
        )
        .join(broadcast(bucket_offsets), "_bucket", "left")
        .withColumn(offset_col, col(offset_col) + col("_start"))
        .drop("_bucket", "_count", "_start")
    )


def explode_by_count(
    groups: DataFrame, count: Column, order_by: Sequence[str]
) -> DataFrame:
    """Repeat each row of a small table of groups ``count`` times.

    ``local_no`` numbers the rows within a group and ``global_no`` across groups in ``order_by`` order, both from 1.
    Groups are split into chunks and repartitioned across all tasks before being exploded. The planner estimates
    the result to be as small as ``groups``, so materialize it before using it as the lookup side of a join.
    """
    with_counts = groups.withColumn("_count", count.cast("long")).filter(
        col("_count") > 0
    )
    chunks = (
        with_counts.withColumn(
            "_before", _exclusive_cumsum("_count", Window.orderBy(*order_by))
        )
        .withColumn("_first", explode(sequence(lit(1), "_count", lit(ROWS_PER_CHUNK))))
        .repartition(get_parallelism(groups.sparkSession))
    )
    chunk_end = least(col("_first") + (ROWS_PER_CHUNK - 1), col("_count"))
    return (
        chunks.withColumn("local_no", explode(sequence("_first", chunk_end)))
        .withColumn("global_no", col("_before") + col("local_no"))
        .drop("_count", "_before", "_first")
    )

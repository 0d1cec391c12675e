"""Column profiling for exploring unfamiliar tables.

Columns of the same type, across all tables, are unpivoted into one narrow DataFrame and share a pre-aggregated
shuffle. Each column is therefore read once, and values don't need to be cast to strings for comparison.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    length,
    lit,
    stack,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DateType, FractionalType, IntegralType

from caudal.functions.values import nan_to_null, sum_or_zero
from caudal.operators.combine import union_by_name
from caudal.sources.tables import read_bank_tables

_PROFILE_TYPES = {
    IntegralType: "bigint",
    FractionalType: "double",
    DateType: "date",
    DataType: "string",
}


class _ProfiledColumn(NamedTuple):
    table: str
    name: str
    kind: str


def _get_profile_type(data_type: DataType) -> str:
    return next(
        profile_type
        for base_type, profile_type in _PROFILE_TYPES.items()
        if isinstance(data_type, base_type)
    )


def _compute_column_stats(
    tables: Mapping[str, DataFrame],
    columns: Mapping[int, _ProfiledColumn],
    profile_type: str,
) -> DataFrame:
    """Compute statistics for ``columns``, which are keyed by index and all share ``profile_type``."""

    def unpivot_table(table: str) -> DataFrame:
        column_names = {
            index: column.name
            for index, column in columns.items()
            if column.table == table
        }
        stack_args = [
            arg
            for index, name in column_names.items()
            for arg in (lit(index), col(name).cast(profile_type))
        ]
        return tables[table].select(
            stack(lit(len(column_names)), *stack_args).alias("column_no", "value")
        )

    value = col("value")
    frequencies = (
        union_by_name(
            map(unpivot_table, sorted({column.table for column in columns.values()}))
        )
        .groupBy(
            "column_no",
            (nan_to_null(value) if profile_type == "double" else value).alias("value"),
        )
        .agg(count("*").alias("rows"))
    )
    # Add a placeholder row per column so that empty tables still appear in the profile. It doesn't affect the counts.
    placeholder_df = frequencies.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns)))
    )

    numeric_value = (value if profile_type in ("bigint", "double") else lit(None)).cast(
        "double"
    )
    date_value, string_value = (
        (value if profile_type == dtype else lit(None)).cast(dtype)
        for dtype in ("date", "string")
    )
    return (
        union_by_name([frequencies, placeholder_df.toDF("column_no")])
        .groupBy("column_no")
        .agg(
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero(when(value.isNull(), col("rows"))).alias("missing"),
            count(value).alias("distinct_values"),
            zeroifnull(F.max(when(value.isNotNull(), col("rows")))).alias("top_count"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min(date_value).alias("min_date"),
            F.max(date_value).alias("max_date"),
            F.max(length(string_value)).alias("max_length"),
        )
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts and min/max statistics per column. Null and NaN count as missing; empty strings don't."""
    columns = [
        _ProfiledColumn(table_name, field.name, _get_profile_type(field.dataType))
        for table_name, df in tables.items()
        for field in df.schema
    ]
    profiles = union_by_name(
        _compute_column_stats(
            tables,
            {
                index: column
                for index, column in enumerate(columns)
                if column.kind == profile_type
            },
            profile_type,
        )
        for profile_type in sorted({column.kind for column in columns})
    )
    return profiles.select(
        get(lit([column.table for column in columns]), "column_no").alias("table_name"),
        get(lit([column.name for column in columns]), "column_no").alias("column_name"),
        *profiles.drop("column_no").columns,
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the five bank tables."""
    return profile_tables(read_bank_tables(spark, data_dir))

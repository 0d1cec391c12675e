"""Publish the bank tables to the catalog and reconcile their row counts with the input."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from caudal.operators.bounded import collect_distinct_values
from caudal.operators.combine import union_by_name
from caudal.session import map_concurrently
from caudal.sources.catalog import Schema
from caudal.sources.schemas import TABLE_COLUMNS
from caudal.sources.storage import resolve_bank_output_folder, replace_table
from caudal.sources.tables import conform_to_schema, read_bank_tables


class IncompleteLoadError(RuntimeError):
    """Raised when a published table's row count differs from that of its input."""


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table in a single query."""
    return union_by_name(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def _compute_table_stats(name: str, df: DataFrame) -> DataFrame:
    column_count = len(df.columns)
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        lit(column_count).alias("column_count"),
        (count("*") * column_count - sum(map(count, df.columns))).alias("null_cells"),
    )


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], schema: str, folder: str
) -> DataFrame:
    """Conform each table to its declared columns, overwrite it in the catalog, and return stats on the published data."""
    target_schema = Schema(spark, schema, folder)

    def publish_table(name: str) -> DataFrame:
        return _compute_table_stats(
            name,
            target_schema.publish(
                name, conform_to_schema(tables[name], TABLE_COLUMNS[name])
            ),
        )

    report = replace_table(
        union_by_name(map_concurrently(spark, publish_table, tables)),
        f"{folder}/load_report",
    )
    count_mismatches = count_table_rows(tables).join(
        report, ["table_name", "row_count"], "left_anti"
    )
    if incomplete_tables := collect_distinct_values(count_mismatches, "table_name"):
        raise IncompleteLoadError(
            f"row counts differ from the input in {', '.join(incomplete_tables)}"
        )
    return report


def publish_gold_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    schema: str = "gold",
) -> DataFrame:
    """Overwrite the five bank tables in the gold schema, converting NaN to null, and validate the load."""
    return publish_tables(
        spark,
        read_bank_tables(spark, data_dir),
        schema,
        resolve_bank_output_folder(spark, out_dir, data_dir),
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the five bank tables as a quick load completeness check."""
    return count_table_rows(read_bank_tables(spark, data_dir))

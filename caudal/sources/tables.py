"""Reading the input tables, which are stored in one data folder as ``<table>.parquet`` files or folders."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from caudal.functions.values import nan_to_null
from caudal.sources.schemas import BANK_TABLES, TABLE_COLUMNS, to_ddl


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table within a data folder."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, without any cleaning."""
    return (
        spark.read.schema(to_ddl(TABLE_COLUMNS[table]))
        .parquet(table_path(data_dir, table))
        .select(*TABLE_COLUMNS[table])
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables and return them in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_bank_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five bank tables, keyed by table name."""
    return {table: read_table(spark, data_dir, table) for table in BANK_TABLES}


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their names from the JVM."""
    return len(df._jdf.inputFiles())


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins and unions with it are optimized away."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select exactly the declared columns, in order and cast to their declared types.

    NaN values, failed casts and columns missing from the input all become null.
    """
    input_columns = set(df.columns)

    def conform_column(name: str, data_type: str) -> Column:
        value = (col(name) if name in input_columns else lit(None)).try_cast(data_type)
        return (nan_to_null(value) if data_type == "double" else value).alias(name)

    return df.select(
        *[conform_column(name, data_type) for name, data_type in columns.items()]
    )

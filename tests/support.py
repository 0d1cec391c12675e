"""Test helpers for building small tables and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caudal.sources.schemas import TABLE_COLUMNS, to_ddl
from caudal.sources.tables import table_path
from caudal.statements import load_job_sql

NAN = float("nan")


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def _add_row_ids(table_name: str, rows: list[dict]) -> list[dict]:
    first_column, dtype = next(iter(TABLE_COLUMNS[table_name].items()))
    return [
        {first_column: row_id, **row} if dtype == "bigint" else row
        for row_id, row in enumerate(rows, start=1)
    ]


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build an input DataFrame from partial rows. Row IDs default to a sequence starting at 1."""
    return make_df(
        spark, to_ddl(TABLE_COLUMNS[table_name]), _add_row_ids(table_name, rows)
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to a data directory and return its path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, columns in TABLE_COLUMNS.items():
        rows = _add_row_ids(table_name, tables.get(table_name, []))
        pq.write_table(
            make_arrow_table(to_ddl(columns), rows),
            table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table with PyArrow, bypassing Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)),
        key=lambda row: [(v is not None, v) for v in row],
    )


def run_duckdb_query(data_dir: str, sql: str, **dataframes: DataFrame) -> pa.Table:
    """Run SQL in DuckDB over the tables in a data directory and any named Spark DataFrames."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_COLUMNS:
            path = Path(table_path(data_dir, table_name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        for table_name, df in dataframes.items():
            connection.register(table_name, df.toArrow())
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for column in actual.column_names:
        if not actual[column].equals(expected[column]):
            for row_index, pair in enumerate(
                zip(
                    actual[column].to_pylist(),
                    expected[column].to_pylist(),
                    strict=True,
                )
            ):
                assert _is_close(*pair), (
                    column,
                    actual.slice(row_index, 1).to_pylist(),
                    pair[1],
                )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_matches_sql(result_df: DataFrame, job, data_dir: str) -> None:
    assert_same_rows(result_df, run_duckdb_query(data_dir, load_job_sql(job)))


def assert_proportions(values: list, weights: dict) -> None:
    """Assert that only values in `weights` occur, each with a frequency within five standard errors of its weight."""
    counts = Counter(values)
    assert set(counts) <= set(weights)
    for value, weight in weights.items():
        std_error = math.sqrt(weight * (1 - weight) / len(values))
        assert abs(counts[value] / len(values) - weight) <= 5 * std_error + 1e-12, (
            value,
            counts,
        )


def assert_equal_proportions(values: list, categories) -> None:
    assert_proportions(values, dict.fromkeys(categories, 1 / len(categories)))


def assert_moments(values: list[float], mean: float, stddev: float) -> None:
    """Assert that the sample mean and standard deviation are within five standard errors of the expected values."""
    sample_mean = math.fsum(values) / len(values)
    sample_stddev = math.sqrt(
        math.fsum((value - sample_mean) ** 2 for value in values) / (len(values) - 1)
    )
    assert abs(sample_mean - mean) <= 5 * stddev / math.sqrt(len(values))
    assert abs(sample_stddev - stddev) <= 5 * stddev / math.sqrt(2 * len(values))


def assert_uniform(
    values: list[float], low: float, high: float, slack: float = 0.0
) -> None:
    assert low - slack <= min(values) and max(values) <= high + slack
    assert_moments(values, (low + high) / 2, (high - low) / math.sqrt(12))


def make_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner: type, method: str, call_no: int):
    """Simulate a crash just before call number `call_no` (1-based) of `method` and expect the block to raise."""
    original = getattr(owner, method)
    call_counter = count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call_no:
            raise SimulatedCrash("simulated stop")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, crash_on_nth_call), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

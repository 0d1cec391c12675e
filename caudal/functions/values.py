"""Null handling and null-safe aggregates. In double columns, both NaN and null represent missing values."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    count,
    count_if,
    isnan,
    lit,
    nanvl,
    transform,
    try_divide,
)


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(*names: str) -> str:
    """Backtick-quote each part of an identifier so that Spark treats dots and special characters literally."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def nan_to_null(col: Column | str) -> Column:
    """Replace NaN with null. Needed before comparisons because Spark orders NaN above every number."""
    return nanvl(col, lit(None).cast("double"))


def is_positive(col: Column | str) -> Column:
    """Check whether the value is positive and not NaN, in a form that allows Parquet predicate pushdown."""
    return (as_column(col) > 0) & ~isnan(col)


def null_to_false(condition: Column) -> Column:
    """Treat a null condition as false."""
    return coalesce(condition, lit(False))


def sum_or_zero(col: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(col), lit(0))


def array_total(numbers: Column) -> Column:
    """Sum the elements of an array of doubles."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def fraction_where(condition: Column) -> Column:
    """Aggregate function: return the fraction of rows matching the condition, or null if there are no rows."""
    return try_divide(count_if(condition), count("*"))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)

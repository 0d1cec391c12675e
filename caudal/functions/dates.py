"""Date expressions. All are independent of the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    datediff,
    element_at,
    floor,
    lit,
    month,
    sequence,
    trunc,
    unix_seconds,
)

from caudal import bank

MICROS_PER_DAY = 86_400_000_000


def days_in_period(start_date: date, end_date: date) -> int:
    """Return the number of days from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the period ends on {end_date}, before it begins on {start_date}"
        )
    return (end_date - start_date).days + 1


def date_sequence(start_date: date, end_date: date) -> Column:
    """Return an array of all dates from ``start_date`` to ``end_date``, inclusive."""
    return sequence(
        lit(start_date),
        date_add(lit(start_date), days_in_period(start_date, end_date) - 1),
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))


def seasonal_factor(
    date_col: Column | str, factors: Sequence[float] = bank.MONTHLY_SEASONALITY
) -> Column:
    """Look up the seasonal factor for the date's month."""
    return element_at(lit(list(factors)), month(date_col))


def seasonal_trend(
    base: Column,
    date_col: Column | str,
    start_date: date = bank.KPIS_START_DATE,
    yearly_growth: float = bank.YEARLY_GROWTH,
    factors: Sequence[float] = bank.MONTHLY_SEASONALITY,
) -> Column:
    """Scale ``base`` by linear (non-compounding) growth since ``start_date`` and by the seasonal factor."""
    years = datediff(date_col, lit(start_date)) / 365
    return base * (1 + years * yearly_growth) * seasonal_factor(date_col, factors)

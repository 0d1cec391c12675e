"""Exact monetary arithmetic.

Amounts are summed as 64-bit integer cents and converted to decimals only for output. This is as
exact as decimal arithmetic and keeps aggregation buffers in primitive types.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rint, when

from caudal.functions.values import as_column

MONEY = "decimal(18,2)"


def decimal_cents(amount: Column | str) -> Column:
    """Convert a decimal amount with scale 2 to integer cents."""
    return (as_column(amount) * 100).cast("long")


def to_cents(amount: Column | str) -> Column:
    """Round a double amount half up to integer cents, or return null if it is missing or overflows ``MONEY``.

    Amounts that round unambiguously take a floating-point fast path. Only very large amounts and those
    close to half a cent, such as 1.005, fall back to the much slower decimal cast.
    """
    amount = as_column(amount)
    scaled = amount * 100
    rounded = rint(scaled)
    is_unambiguous = (F.abs(scaled - rounded) < 0.49) & (F.abs(scaled) < 1e13)
    return when(is_unambiguous, rounded.cast("long")).otherwise(
        decimal_cents(amount.try_cast(MONEY))
    )


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to a decimal amount with scale 2."""
    return (as_column(cents).cast("decimal(19,0)") * lit(Decimal("0.01"))).cast(MONEY)

"""Deterministic random column expressions.

Spark's ``rand`` depends on partitioning, so a task retry or a different cluster size can change its
output. Here each value is derived from a hash of the seed, the draw name and the row key: the same
row always gets the same value, and draws with different names are independent.
"""

import hashlib
import math
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    cos,
    date_add,
    exp,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    rint,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from caudal.functions.labels import case_when, recode
from caudal.functions.values import evaluate_once

DEFAULT_SEED = 42

Number = Column | float


class RandomColumnGenerator:
    """Generates deterministic random columns for one table. The ``key`` columns uniquely identify its rows."""

    def __init__(self, seed: int, namespace: str, *key: Column | str):
        self._stream = f"{seed}/{namespace}"
        self._key = key

    def bits(self, name: str) -> Column:
        """Return a random 64-bit integer."""
        digest = hashlib.blake2b(
            f"{self._stream}/{name}".encode(), digest_size=8
        ).digest()
        return xxhash64(*self._key, lit(int.from_bytes(digest, "big", signed=True)))

    def unit(self, name: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        return (shiftrightunsigned(self.bits(name), 12) + 0.5) * 2.0**-52

    def uniform(self, name: str, low: Number, high: Number) -> Column:
        """Sample uniformly between ``low`` and ``high``."""
        return self.unit(name) * (high - low) + low

    def integer(self, name: str, low: Number, high: Number) -> Column:
        """Sample an integer from ``[low, high)``, or return ``low`` if the bounds are equal."""
        return floor(self.unit(name) * (high - low)) + low

    def day(self, name: str, start_date: date, num_days: int) -> Column:
        """Sample a date from the ``num_days`` days starting at ``start_date``."""
        return date_add(lit(start_date), self.integer(name, 0, num_days).cast("int"))

    def normal(self, name: str, mean: Number, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(log(self.unit(f"{name}/radius")) * -2)
        return radius * cos(self.unit(f"{name}/angle") * math.tau) * stddev + mean

    def lognormal(self, name: str, median: Number, log_stddev: float) -> Column:
        """Sample from a log-normal distribution with the given ``median``."""
        return exp(self.normal(name, 0.0, log_stddev)) * median

    def element(self, name: str, array: Column) -> Column:
        """Sample one element uniformly from an array column, or return null if the array is empty."""
        return get(array, self.integer(name, 0, size(array)).cast("int"))

    def choice(self, name: str, options: Sequence | Mapping) -> Column:
        """Sample one option: uniformly from a sequence, or by weight from an option-to-weight mapping."""
        bits = self.bits(name)
        if isinstance(options, Mapping):
            *cum_weights, total = accumulate(options.values())
            thresholds = [
                min(round(cum_weight / total * 2**64) - 2**63, 2**63 - 1)
                for cum_weight in cum_weights
            ]
            index = sum(
                ((bits >= threshold).cast("int") for threshold in thresholds), lit(0)
            )
        else:
            index = pmod(bits, lit(len(options))).cast("int")
        return get(lit(list(options)), index)

    def choice_by(
        self, name: str, label: Column | str, options: Mapping[str, Sequence | Mapping]
    ) -> Column:
        """Apply ``choice`` to the options for the row's label, or return null if the label is unmapped."""
        return case_when(
            label, {key: self.choice(name, choices) for key, choices in options.items()}
        )

    def thin_and_repeat(
        self, name: str, items: Column, probability: Number, max_repeats: int
    ) -> Column:
        """Keep each of the distinct ``items`` with the given probability and repeat it 1 to ``max_repeats`` times.

        Spark interprets higher-order function lambdas instead of generating code for them, so everything that
        doesn't depend on the item is precomputed once per row.
        """
        threshold = lit(probability) * 2.0**64 - 2.0**63
        row_params = struct(
            self.bits(f"{name}/kept").alias("kept"),
            self.bits(f"{name}/copies").alias("copies"),
            greatest(least(threshold, lit(2.0**63 - 1024)), lit(-(2.0**63)))
            .cast("long")
            .alias("limit"),
        )

        def sample_items(params: Column) -> Column:
            def repeat_item(item: Column) -> Column:
                return array_repeat(
                    item, pmod(F.hash(params["copies"], item), lit(max_repeats)) + 1
                )

            sampled = F.filter(
                items, lambda item: xxhash64(params["kept"], item) < params["limit"]
            )
            return flatten(transform(sampled, repeat_item))

        return evaluate_once(row_params, sample_items)


def fast_round(col: Column, scale: int) -> Column:
    """Round a generated double using floating-point arithmetic, which is much faster than Spark's decimal ``round``."""
    return rint(col * 10**scale) / 10**scale


def lookup_bounds(
    label: Column | str, ranges: Mapping[str, tuple[float, float]]
) -> tuple[Column, Column]:
    """Look up the lower and upper bounds for the row's label, for use with ``uniform`` or ``integer``."""
    lower_bounds = {key: low for key, (low, _) in ranges.items()}
    upper_bounds = {key: high for key, (_, high) in ranges.items()}
    return recode(label, lower_bounds), recode(label, upper_bounds)

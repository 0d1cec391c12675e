"""Defect types. Each function builds a defect definition that can be injected into any table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, floor, get, lit, lower

from caudal.functions.draws import RandomColumnGenerator


@dataclass(frozen=True)
class InjectionContext:
    """The inputs available to a defect when it modifies a target row."""

    draw_no: Column
    donated: Column
    draws: RandomColumnGenerator


@dataclass(frozen=True)
class Defect:
    """A defect to inject into exactly ``rows`` rows. ``change`` returns the new value of each affected column.

    Only rows matching ``eligible`` are targeted. If ``donor_column`` is set, each target row also receives that
    column's value from another random row.
    """

    rows: int
    change: Callable[[InjectionContext], Mapping[str, Column]]
    eligible: Column | None = None
    donor_column: str | None = None


def inject_constants(
    num_rows: int, *variants: Mapping[str, object], eligible: Column | None = None
) -> Defect:
    """Set columns to constants. Target rows are split evenly across the variants, which must set the same columns."""

    def get_replacements(ctx: InjectionContext) -> dict[str, Column]:
        variant_index = floor((ctx.draw_no - 1) * len(variants) / num_rows).cast("int")
        return {
            name: get(lit([variant[name] for variant in variants]), variant_index)
            for name in variants[0]
        }

    return Defect(num_rows, get_replacements, eligible)


def inject_derived_value(num_rows: int, column: str, value: Column) -> Defect:
    """Replace a value with an expression evaluated on the same row."""
    return Defect(num_rows, lambda ctx: {column: value})


def inject_nulls(num_rows: int, column: str) -> Defect:
    """Set a column to null."""
    return inject_derived_value(num_rows, column, lit(None))


def inject_case_drift(num_rows: int, column: str) -> Defect:
    """Convert a string column to lowercase."""
    return inject_derived_value(num_rows, column, lower(column))


def inject_duplicate_keys(num_rows: int, column: str) -> Defect:
    """Overwrite a string key with another row's key, so that two different entities share one id."""
    return Defect(num_rows, lambda ctx: {column: ctx.donated}, donor_column=column)


def inject_orphan_keys(
    num_rows: int, column: str, make_orphan_key: Callable[[Column], Column]
) -> Defect:
    """Replace a foreign key with an orphan key. ``make_orphan_key`` maps each zero-based index to a distinct id."""
    return Defect(num_rows, lambda ctx: {column: make_orphan_key(ctx.draw_no - 1)})


def inject_out_of_range(
    num_rows: int, column: str, low: float, high: float, times: Column | int = 1
) -> Defect:
    """Replace a number with a uniform random value multiplied by ``times``. Integer bounds give an integer draw."""
    sampler = (
        RandomColumnGenerator.integer
        if isinstance(low, int) and isinstance(high, int)
        else RandomColumnGenerator.uniform
    )
    return Defect(
        num_rows, lambda ctx: {column: sampler(ctx.draws, column, low, high) * times}
    )


def inject_wrong_category(
    num_rows: int, column: str, categories: Sequence[str]
) -> Defect:
    """Replace a category with a different valid one."""
    other_categories = array_except(lit(list(categories)), array(column))
    return Defect(
        num_rows, lambda ctx: {column: ctx.draws.element(column, other_categories)}
    )

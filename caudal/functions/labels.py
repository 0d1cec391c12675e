"""Column expressions for mapping and normalizing labels and building business keys."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    greatest,
    length,
    lit,
    lower,
    lpad,
    trim,
    try_element_at,
    when,
)

from caudal.functions.values import as_column


def recode(label: Column | str, mapping: Mapping, default=None) -> Column:
    """Map a label to a literal by exact match in ``mapping``, falling back to ``default``."""
    keys_and_values = [lit(item) for pair in mapping.items() for item in pair]
    return coalesce(
        try_element_at(create_map(*keys_and_values), as_column(label)), lit(default)
    )


def case_when(label: Column | str, cases: Mapping[str, Column]) -> Column:
    """Return the expression whose key exactly matches the label, or null. Only that branch is evaluated."""
    return coalesce(
        *[when(as_column(label) == key, value) for key, value in cases.items()]
    )


def bucketize(col: Column | str, lower_bounds: Mapping) -> Column:
    """Return the label of the value's bucket, or null below the first bucket. Lower bounds are inclusive."""
    col = as_column(col)
    labels_desc = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    return coalesce(*[when(col >= lower_bounds[label], label) for label in labels_desc])


def match_canonical_label(
    label: Column | str, canonical_labels: Iterable[str]
) -> Column:
    """Return the canonical label that matches case-insensitively, or null."""
    return recode(
        lower(label), {value.lower(): value for value in canonical_labels}
    ).cast("string")


def normalize_label(label: Column | str, canonical_labels: Iterable[str]) -> Column:
    """Return the canonical label if only case or surrounding spaces differ, otherwise the label unchanged."""
    label = as_column(label)
    canonical_labels = list(canonical_labels)
    normalized = coalesce(match_canonical_label(trim(label), canonical_labels), label)
    return when(label.isin(canonical_labels), label).otherwise(normalized)


def zero_pad(col: Column | str, width: int) -> Column:
    """Left-pad a number with zeros to ``width`` digits. Longer numbers are never truncated."""
    text = as_column(col).cast("string")
    return lpad(text, greatest(length(text), lit(width)), lit("0"))


def business_key(*parts: Column | str) -> Column:
    """Build an ID such as ``SUC-NI-0001``. String parts are treated as literals, not column names."""
    return concat_ws("-", *map(lit, parts))


def customer_key(country: Column | str, number: Column, prefix: str) -> Column:
    """Build a customer ID such as ``BANK-PA-CLI-000001``."""
    return business_key(prefix, country, "CLI", zero_pad(number, 6))

"""Column expressions for text and arrays."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    coalesce,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

from caudal.functions.values import evaluate_once

# In Spark's regex dialect, this matches a run of any characters except space and 0x09 to 0x0D.
WORD_PATTERN = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. Pure ASCII text takes a much faster path."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def split_words(text: Column | str) -> Column:
    """Split text into words, in order. Null text returns an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    """Count the matches of a regex pattern. Null text is treated as empty."""
    return regexp_count(null_to_empty(text), lit(pattern)).cast("long")


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null text returns a single empty line."""
    return split(null_to_empty(text), "\n")


def non_blank_lines(text: Column | str) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))


def split_array(items: Column, is_chunk_end: Callable[[Column], Column]) -> Column:
    """Split an array into chunks, ending one at each 1-based position that satisfies ``is_chunk_end``."""

    def build_chunks(ends: Column) -> Column:
        def slice_chunk(end: Column, index: Column) -> Column:
            start = coalesce(get(ends, index - 1), lit(0))
            return F.slice(items, start + 1, end - start)

        return transform(ends, slice_chunk)

    return evaluate_once(
        F.filter(transform(items, lambda _, index: index + 1), is_chunk_end),
        build_chunks,
    )


def split_array_on_change(items: Column, field: str) -> Column:
    """Split an array of structs wherever the value of ``field`` changes. The field must be non-null."""
    return split_array(
        items,
        lambda position: ~items[position - 1][field].eqNullSafe(
            get(items, position)[field]
        ),
    )


def search_sorted(sorted_array: Column, value: Column) -> Column:
    """Count the elements <= ``value`` in an ascending array using binary search. Return 0 if either input is null."""

    def advance(rank: Column, bit: Column) -> Column:
        next_rank = rank + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, next_rank - 1) <= value, next_rank).otherwise(
            rank
        )

    highest_bit = ceil(log2(greatest(size(sorted_array), lit(1)))).cast("int")
    return aggregate(sequence(highest_bit, lit(0), lit(-1)), lit(0), advance)


def sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether an ascending array contains the non-null ``value``. A null array returns false."""
    return evaluate_once(
        value,
        lambda target: get(
            sorted_array, search_sorted(sorted_array, target) - 1
        ).eqNullSafe(target),
    )

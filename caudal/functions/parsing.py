"""Strict parsers for input that Spark's built-in parsers handle too leniently.

By default, Spark pads short CSV lines, ignores trailing content after a JSON value and accepts ``2026-5-1``
as a date. A bank must quarantine such input instead, so these parsers return null for it.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_csv, from_json, get, lit, when, xxhash64

from caudal.functions.values import evaluate_once

_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_CSV_OPTIONS = {"escape": '"'}
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_csv_record(line: Column, fields: Sequence[str]) -> Column:
    """Parse a CSV line into a struct of strings, or null if the field count is wrong. Empty fields become null."""
    pattern = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{len(fields) - 1}}}\z"
    schema = ", ".join(f"{field} string" for field in fields)
    return when(line.rlike(pattern), from_csv(line, schema, _CSV_OPTIONS))


def parse_json_record(text: Column, schema_ddl: str) -> Column:
    """Parse the text into a struct with ``schema_ddl``, or return null unless it is exactly one JSON object.

    The text is wrapped in an array and followed by a sentinel derived from its own hash. The sentinel
    is parsed as the second element only if the text is complete and has no trailing content.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"_seal":"'), sentinel, lit('"}]'))
    parsed = from_json(
        wrapped, f"array<struct<{schema_ddl}, _seal string>>", _JSON_OPTIONS
    )
    return evaluate_once(
        parsed, lambda items: when(get(items, 1)["_seal"] == sentinel, get(items, 0))
    )


def is_valid_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type, using a sentinel like ``parse_json_record``."""
    sentinel = xxhash64(text).cast("string")
    items = from_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _JSON_OPTIONS,
    )
    return get(items, 1).eqNullSafe(sentinel)


def iso_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date, or return null."""
    return when(
        text.rlike(r"\A\d{4}-\d{2}-\d{2}\z") & (text >= "0001"), text.try_cast("date")
    )


def plain_number(text: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part as a double, or return null."""
    return when(text.rlike(r"\A-?\d+(?:\.\d+)?\z"), text.try_cast("double"))

"""Parsing CSV and JSON lines into typed transaction records.

No trimming, case normalization or business rule validation happens here. A malformed line keeps its raw text
in ``corrupt_record`` and has null in every field, so that it is neither dropped nor partially parsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    json_object_keys,
    lit,
    nullif,
    octet_length,
    replace,
    sort_array,
    to_json,
    when,
)

from caudal.functions.parsing import (
    parse_csv_record,
    iso_date,
    parse_json_record,
    plain_number,
)
from caudal.functions.values import null_to_false
from caudal.sources.schemas import TRANSACTION_FIELDS

CSV = ".csv"
JSON_LINES = ".jsonl"
FIELDS = list(TRANSACTION_FIELDS)
CSV_HEADER = ",".join(FIELDS)

# Parsing the amount as a variant preserves its JSON type, which distinguishes the number 12 from the string "12".
_JSON_SCHEMA = ", ".join(
    f"{name} {'variant' if name == 'amount' else 'string'}" for name in FIELDS
)


def has_format(suffix: str) -> Column:
    """Return whether the line's source file name ends with ``suffix``."""
    return col("file_name").endswith(suffix)


def _extra_keys(line: Column) -> Column:
    """Return the JSON keys that are not in the schema, as a sorted, comma-separated string.

    Every key needs a colon, so the second parse is skipped for lines with no more colons than non-null known fields.
    """
    known_field_count = sum(col(name).isNotNull().cast("int") for name in FIELDS)
    colon_count = octet_length(line) - octet_length(replace(line, lit(":")))
    unknown_keys = sort_array(array_except(json_object_keys(line), lit(FIELDS)))
    return when(
        colon_count > known_field_count, array_join(unknown_keys, ",")
    ).otherwise("")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with the ten transaction fields, ``extra_keys`` and ``corrupt_record``.

    The suffix of ``file_name`` determines the format. Empty lines and CSV headers are skipped. A line is
    well formed if it is ten CSV fields or one JSON object, and its date and amount are missing or
    parseable. ``extra_keys`` lists the unknown keys of a JSON object, which indicate schema drift.
    """
    line = col("raw_line")
    lineage_columns = [name for name in lines.columns if name != "raw_line"]
    parsed_df = lines.filter(
        (line != "") & ~(has_format(CSV) & (line == CSV_HEADER))
    ).withColumns(
        {
            "csv": when(has_format(CSV), parse_csv_record(line, FIELDS)),
            "json": when(has_format(JSON_LINES), parse_json_record(line, _JSON_SCHEMA)),
        }
    )

    json_amount = nullif(to_json("json.amount"), lit("null"))
    raw_values = {
        name: coalesce(f"csv.{name}", f"json.{name}")
        for name in FIELDS
        if name != "amount"
    }
    typed_df = parsed_df.withColumn("json_amount", json_amount).withColumns(
        {
            **raw_values,
            "transaction_date": iso_date(raw_values["transaction_date"]),
            "amount": coalesce(
                plain_number(col("csv.amount")), col("json_amount").try_cast("double")
            ),
            "date_given": raw_values["transaction_date"].isNotNull(),
            "amount_given": coalesce("csv.amount", "json_amount").isNotNull(),
        }
    )

    is_well_formed = null_to_false(
        (col("csv").isNotNull() | col("json").isNotNull())
        & (col("transaction_date").isNotNull() == col("date_given"))
        & (col("amount").isNotNull() == col("amount_given"))
    )
    return typed_df.select(
        *lineage_columns,
        *[when(is_well_formed, col(name)).alias(name) for name in FIELDS],
        when(is_well_formed & has_format(JSON_LINES), _extra_keys(line)).alias(
            "extra_keys"
        ),
        when(~is_well_formed, line).alias("corrupt_record"),
    )

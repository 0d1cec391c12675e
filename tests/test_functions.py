"""Tests for column expressions, checked against hand-computed values and the Python standard library."""

import csv
import io
import json
import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, to_json

from caudal import bank
from caudal.functions.credit import dpd_bucket, loan_status, repayment_schedule
from caudal.functions.dates import date_sequence, seasonal_trend, utc_day
from caudal.functions.draws import RandomColumnGenerator
from caudal.functions.labels import zero_pad, recode, normalize_label
from caudal.functions.money import to_cents, from_cents
from caudal.functions.parsing import (
    parse_csv_record,
    iso_date,
    parse_json_record,
    plain_number,
)
from tests.support import (
    NAN,
    assert_equal_proportions,
    assert_moments,
    assert_proportions,
    assert_uniform,
    make_df,
    collect_dicts,
    collect_tuples,
)


def evaluate_expression(spark, data_type: str, values: list, expression) -> list:
    df = make_df(spark, f"position int, value {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in collect_tuples(
            df.select("position", expression(col("value")).alias("result"))
        )
    ]


def test_to_cents_matches_decimal_half_up_rounding(spark):
    rng = random.Random(3)
    amounts = [
        1.005,
        -1.005,
        2.675,
        0.004,
        0.005,
        9999.995,
        1e12 + 0.125,
        123456789012345.67,
    ]
    amounts += [
        round(rng.uniform(-1, 1) * 10 ** rng.randrange(13), rng.choice([2, 3, 9]))
        for _ in range(5_000)
    ]
    expected = [
        Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for amount in amounts
    ]
    assert (
        evaluate_expression(
            spark, "double", amounts, lambda amount: from_cents(to_cents(amount))
        )
        == expected
    )


def test_to_cents_returns_null_for_invalid_amounts(spark):
    assert (
        evaluate_expression(
            spark, "double", [None, NAN, float("inf"), -1e300], to_cents
        )
        == [None] * 4
    )


def test_delinquency_bucket_bounds_are_inclusive(spark):
    days_past_due = [None, -5, 0, 1, 30, 31, 60, 61, 90, 91]
    buckets = [
        None,
        None,
        "Al_Dia",
        "1-30",
        "1-30",
        "31-60",
        "31-60",
        "61-90",
        "61-90",
        "Mayor_90",
    ]
    statuses = [None] * 2 + ["Vigente"] * 3 + ["Vencido"] * 4 + ["Castigado"]
    assert evaluate_expression(spark, "bigint", days_past_due, dpd_bucket) == buckets
    assert evaluate_expression(spark, "bigint", days_past_due, loan_status) == statuses


@pytest.mark.parametrize(
    ("speed", "markup", "balance", "payment"),
    [(1.0, 1.0, 6_000, 250), (1.2, 1.04, 4_800, 260), (2.5, 1.0, 0, 250)],
)
def test_straight_line_repayment(spark, speed, markup, balance, payment):
    schema = "disbursement_date date, maturity_date date, original_amount double"
    loan_df = make_df(spark, schema, [(date(2024, 5, 10), date(2028, 4, 19), 12_000.0)])
    schedule = repayment_schedule(bank.AS_OF_DATE, speed, markup)
    assert collect_tuples(loan_df.withColumns(schedule), *schedule) == [
        pytest.approx((48, 0.5, balance, payment))
    ]


def test_normalize_label_ignores_only_case_and_surrounding_spaces(spark):
    labels = ["pyme", " PYME ", "DÉBITO", "Debito", "PYME\t", "", None]
    normalized = evaluate_expression(
        spark,
        "string",
        labels,
        lambda label: normalize_label(label, ["PYME", "Débito"]),
    )
    assert normalized == ["PYME", "PYME", "Débito", "Debito", "PYME\t", "", None]


def test_recode_uses_exact_match_or_default(spark):
    assert evaluate_expression(
        spark,
        "string",
        ["PYME", "pyme", None],
        lambda label: recode(label, {"PYME": 15}, 8),
    ) == [15, 8, 8]


def test_zero_pad_does_not_truncate(spark):
    assert evaluate_expression(
        spark, "bigint", [7, 1234567], lambda number: zero_pad(number, 6)
    ) == ["000007", "1234567"]


def test_seasonal_trend_growth_is_linear(spark):
    days = [date(2024, 1, 1), date(2025, 12, 31), date(2023, 1, 1)]
    trend = evaluate_expression(
        spark, "date", days, lambda day: seasonal_trend(lit(100.0), day)
    )
    assert trend == pytest.approx([95, 108 * 1.08, 96 * 0.95])


def test_utc_day_ignores_the_session_time_zone(spark):
    timestamps = [
        datetime(2026, 5, 1, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 999, timezone.utc),
    ]
    assert evaluate_expression(spark, "timestamp", timestamps, utc_day) == [
        date(2026, 5, 1),
        date(1969, 12, 31),
    ]


def test_date_sequence_rejects_end_before_start(spark):
    with pytest.raises(ValueError, match="before it begins"):
        date_sequence(date(2026, 1, 2), date(2026, 1, 1))


def test_only_valid_iso_dates_and_plain_numbers_are_parsed(spark):
    date_strings = [
        "2024-02-29",
        "2026-02-29",
        "2026-5-1",
        "04/05/2026",
        "2026-05-01 ",
        "2026-05-01\n",
        "0000-01-01",
        "",
    ]
    assert (
        evaluate_expression(spark, "string", date_strings, iso_date)
        == [date(2024, 2, 29)] + [None] * 7
    )
    number_strings = [
        "-12.50",
        "007",
        "1e3",
        "1.",
        ".5",
        "+1",
        " 1",
        "1,250.00",
        "NaN",
        "١",
    ]
    assert (
        evaluate_expression(spark, "string", number_strings, plain_number)
        == [-12.5, 7.0] + [None] * 8
    )


def test_parse_csv_record_matches_strict_python_reader(spark):
    def parse_with_stdlib(line: str):
        try:
            fields = next(csv.reader(io.StringIO(line), strict=True))
        except csv.Error:
            return None
        return [field or None for field in fields] if len(fields) == 3 else None

    # Fuzz with random punctuation to exercise every CSV parser state.
    rng = random.Random(5)
    lines = sorted(
        {
            "".join(rng.choices(',,,""" \\#aé', k=rng.randrange(1, 12)))
            for _ in range(30_000)
        }
    )
    df = make_df(spark, "line string", [(line,) for line in lines])
    parsed = collect_dicts(
        df.select("line", parse_csv_record(col("line"), "abc").alias("record"))
    )
    fields_by_line = {
        row["line"]: row["record"] and list(row["record"].values()) for row in parsed
    }
    assert sum(fields is not None for fields in fields_by_line.values()) > 1_000
    assert {
        line: fields
        for line, fields in fields_by_line.items()
        if fields != parse_with_stdlib(line)
    } == {}


def test_parse_json_record_requires_a_single_complete_object(spark):
    valid = ['{"a": "x"}', ' {\n"b": [1], "a": "\\u0078"} ', '{"a":"x","_seal":"1"}']
    # Synthetic, deliberately invalid documents.
    invalid = [
        '{"a":"x"} y',
        '{"a":"x"}{}',
        '{"a":"x"},{}',
        '{"a":"x"}]',
        '[{"a":"x"}]',
        "{'a':'x'}",
        '{"a":"x"',
    ]
    invalid += [
        '{"a":"x",}',
        '{"a":"x","b":NaN}',
        '{"a":"x","b":"\t"}',
        "null",
        "7",
        "",
        " ",
    ]
    parsed = evaluate_expression(
        spark,
        "string",
        valid + invalid,
        lambda text: to_json(parse_json_record(text, "a string")),
    )
    assert [text and json.loads(text)["a"] for text in parsed] == ["x"] * len(valid) + [
        None
    ] * len(invalid)


def test_random_columns_follow_their_distributions_and_are_independent(spark):
    generator = RandomColumnGenerator(1, "test", "id")
    weights = {"a": 0.7, "b": 0.0, "c": 0.295, "d": 0.005, "e": 0.0}
    samples_df = spark.range(40_000).withColumns(
        {
            "uniform": generator.uniform("uniform", 2, 5),
            "twin": generator.uniform("twin", 2, 5),
            "reseeded": RandomColumnGenerator(2, "test", "id").uniform("uniform", 2, 5),
            "normal": generator.normal("normal", 10, 3),
            "integer": generator.integer("integer", -3, 0),
            "even": generator.choice("even", "xyz"),
            "weighted": generator.choice("weighted", weights),
        }
    )
    values = samples_df.toArrow().to_pydict()
    assert_uniform(values["uniform"], 2, 5)
    assert_moments(values["normal"], 10, 3)
    assert_equal_proportions(values["integer"], [-3, -2, -1])
    assert_equal_proportions(values["even"], "xyz")
    assert_proportions(values["weighted"], weights)
    correlations = np.corrcoef(
        [values[name] for name in ("id", "uniform", "twin", "reseeded", "normal")]
    )
    assert np.abs(correlations - np.eye(5)).max() < 5 / np.sqrt(40_000)


@pytest.mark.parametrize("chance", [0.0, 0.3, 1.0])
def test_thin_and_repeat_follows_expected_distribution(spark, chance):
    sampled_col = RandomColumnGenerator(1, "test", "id").thin_and_repeat(
        "items", lit(list(range(20))), chance, 3
    )
    arrays = [
        row["kept"]
        for row in collect_dicts(spark.range(500).select(sampled_col.alias("kept")))
    ]
    repeat_counts = [array.count(item) for array in arrays for item in range(20)]
    assert_proportions(
        repeat_counts, {0: 1 - chance, 1: chance / 3, 2: chance / 3, 3: chance / 3}
    )

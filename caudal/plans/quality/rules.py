"""Generic data quality rules and three ways to apply them.

``find_violations`` returns the rows that violate one rule, ``with_failure_reasons`` labels each row with the rules it
violates, and ``summarize_rule_results`` counts failures for multiple rules in one pass. Null values fail only rules
that explicitly check for them: ``not_null`` and rules wrapped in ``required``.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    try_divide,
    when,
)

from caudal.functions.values import as_column
from caudal.operators.combine import lookup
from caudal.operators.versions import with_duplicate_stats
from caudal.sources.storage import materialize


@dataclass(frozen=True)
class Rule:
    """A data quality rule. ``fails`` is true for violating rows; ``prepare`` joins in any helper columns it needs."""

    fails: Column
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df


Rules = Mapping[str | int, Rule]


def not_null(value: Column | str) -> Rule:
    """Require a non-null value. Wrap double columns in ``nan_to_null`` first."""
    return Rule(as_column(value).isNull())


def required(value: Column | str, rule: Rule) -> Rule:
    """Require a non-null value that also satisfies ``rule``."""
    return Rule(as_column(value).isNull() | rule.fails, rule.prepare)


def apply_when(condition: Column, rule: Rule) -> Rule:
    """Apply ``rule`` only to rows that match ``condition``; all other rows pass."""
    return Rule(condition & rule.fails, rule.prepare)


def in_range(column: str, low: float, high: float | None = None) -> Rule:
    """Require the value to be within the inclusive bounds."""
    value = col(column)
    return Rule(
        value < low
        if high is None
        else (value < low) | ((value > high) & ~isnan(value))
    )


def in_domain(column: str, allowed_values: Iterable[str]) -> Rule:
    """Require the value to exactly match one of the allowed values."""
    return Rule(col(column).isNotNull() & ~col(column).isin(*allowed_values))


def no_sentinels(column: str, *sentinels: float) -> Rule:
    """Reject any of the given sentinel values."""
    return Rule(col(column).isin(*sentinels))


def ordered(earlier: Column | str, later: Column | str) -> Rule:
    """Require ``earlier`` to be less than or equal to ``later``."""
    return Rule(as_column(earlier) > as_column(later))


def equals_expected(column: str, expected: Column) -> Rule:
    """Require the stored value to equal the expected value derived from the row's other columns."""
    return Rule(col(column) != expected)


def refers_to(column: str, parent_df: DataFrame, *, store_ids: bool = False) -> Rule:
    """Require the foreign key to exist in the same-named column of ``parent_df``, which may contain duplicates.

    With ``store_ids``, the distinct parent IDs are eagerly materialized once instead of recomputed for every batch.
    """
    match_column = f"_{column}_found"
    parent_ids = parent_df.select(column).distinct()
    lookup_df = (materialize(parent_ids) if store_ids else parent_ids).withColumn(
        match_column, lit(True)
    )
    return Rule(
        col(column).isNotNull() & col(match_column).isNull(),
        lambda df: lookup(df, lookup_df, [column]),
    )


def duplicate_stats(key: Sequence[str]) -> Column:
    """Return a duplicate key's ``count`` and ``first`` and ``last`` row IDs. Prepare a rule on that key first."""
    return col(_duplicate_stats_name(key))


def _duplicate_stats_name(key: Sequence[str]) -> str:
    return "_".join(["_copies", *key])


def _duplicate_key_rule(key: Sequence[str], fails: Column) -> Rule:
    stats_column = _duplicate_stats_name(key)
    return Rule(
        fails,
        lambda df: (
            df
            if stats_column in df.columns
            else with_duplicate_stats(df, key, stats_column)
        ),
    )


def unique(*key: str) -> Rule:
    """Require a unique key. All rows with a duplicate key fail, including the first."""
    return _duplicate_key_rule(key, duplicate_stats(key).isNotNull())


def unique_keep_first(*key: str) -> Rule:
    """Require a unique key. Among duplicates, only the row with the lowest ``row_id`` passes."""
    return _duplicate_key_rule(key, col("row_id") > duplicate_stats(key)["first"])


def unique_keep_last(*key: str) -> Rule:
    """Require a unique key. Among duplicates, only the row with the highest ``row_id`` passes."""
    return _duplicate_key_rule(key, col("row_id") < duplicate_stats(key)["last"])


def with_helper_columns(df: DataFrame, rules: Rules) -> DataFrame:
    """Add the helper columns needed to evaluate the rules."""
    for rule in rules.values():
        df = rule.prepare(df)
    return df


def find_violations(df: DataFrame, rule: Rule) -> DataFrame:
    """Return the rows that violate the rule. Predicates on plain columns are pushed down to the scan."""
    return rule.prepare(df).filter(rule.fails)


def failed_rule_names(rules: Rules) -> Column:
    """Return an array of the names of the rules a row violates, in rule order. Helper columns must be present."""
    return array_compact(
        array(*[when(rule.fails, name) for name, rule in rules.items()])
    )


def with_failure_reasons(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``reasons``: the comma-separated names of the violated rules in rule order, or an empty string if none."""
    reasons = concat_ws(
        ",", *[when(rule.fails, str(name)) for name, rule in rules.items()]
    )
    return with_helper_columns(df, rules).select(*df.columns, reasons.alias("reasons"))


def count_per_rule(
    df: DataFrame,
    conditions: Mapping[str | int, Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and ``rule``, with the count of rows matching each of the rule's named conditions."""
    counts = [
        struct(
            lit(rule_name).alias("rule"),
            *[
                count_if(condition).alias(name)
                for name, condition in rule_conditions.items()
            ],
        )
        for rule_name, rule_conditions in conditions.items()
    ]
    return (
        df.groupBy(*by)
        .agg(array(*counts).alias("counts"))
        .select(*by, inline("counts"))
    )


def pass_rate() -> Column:
    """Return the fraction of checked rows that passed, or null if no rows were checked."""
    return (1 - try_divide("rows_failed", "rows_checked")).alias("pass_rate")


def summarize_rule_results(
    df: DataFrame, rules: Rules, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``rows_checked``, ``rows_failed`` and ``pass_rate`` per group and ``rule``, even with zero failures."""
    conditions = {
        name: {"rows_checked": lit(True), "rows_failed": rule.fails}
        for name, rule in rules.items()
    }
    return count_per_rule(with_helper_columns(df, rules), conditions, by).select(
        "*", pass_rate()
    )

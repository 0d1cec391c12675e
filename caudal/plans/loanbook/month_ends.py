"""Month-end snapshots of the loan book: vintage analysis, roll rates and delinquency projections."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    explode,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    max_by,
    posexplode,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from caudal import bank
from caudal.functions.credit import dpd_bucket
from caudal.functions.values import array_total, nan_to_null, sum_or_zero
from caudal.plans.loanbook.changes import CHANGE_ORDER, is_delete, build_loan_versions
from caudal.plans.risk.metrics import compute_risk_metrics
from caudal.sources.schemas import LOAN_CHANGES, LOANS
from caudal.sources.tables import read_tables

OBSERVED_MONTHS = 4
UNKNOWN = "unknown"
CLOSED = "closed"
STATES = (*bank.DPD_BUCKETS, UNKNOWN, CLOSED)


def month_end_dates(start_date: date, months: int) -> list[date]:
    """Return the last day of ``start_date``'s month and of each of the next ``months`` months."""
    month_ends = []
    for offset in range(months + 1):
        year, month = divmod(start_date.year * 12 + start_date.month - 1 + offset, 12)
        month_ends.append(date(year, month + 1, monthrange(year, month + 1)[1]))
    return month_ends


def build_loan_snapshots(
    loans_df: DataFrame,
    changes_df: DataFrame,
    snapshot_dates: Sequence[date],
    *columns: Column | str,
) -> DataFrame:
    """Return a ``records`` array per loan: a struct of ``columns`` for each date, or null where the loan is absent.

    All dates are computed in one partial aggregation, so the feed is shuffled once rather than once per date.
    """
    record = when(~is_delete(), struct(*columns))
    effective_date = col("effective_date")
    latest_records = [
        max_by(
            "record",
            when(
                effective_date.isNull() | (effective_date <= snapshot_date),
                struct(*CHANGE_ORDER),
            ),
        )
        for snapshot_date in snapshot_dates
    ]
    versions_df = build_loan_versions(loans_df, changes_df).select(
        "loan_id", *CHANGE_ORDER, record.alias("record")
    )
    return versions_df.groupBy("loan_id").agg(array(*latest_records).alias("records"))


def compute_vintage_metrics(
    loans_df: DataFrame, changes_df: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Compute risk metrics for each snapshot date by country and disbursement year."""
    vintage = F.year("disbursement_date").alias("vintage")
    snapshots_df = (
        build_loan_snapshots(
            loans_df,
            changes_df,
            snapshot_dates,
            "country_code",
            vintage,
            "outstanding_balance",
            "days_past_due",
        )
        .select(posexplode("records").alias("step", "record"))
        .select(get(lit(list(snapshot_dates)), "step").alias("month_end"), "record.*")
    )
    return compute_risk_metrics(snapshots_df, ["month_end", "country_code", "vintage"])


def count_state_transitions(
    loans_df: DataFrame, changes_df: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Aggregate ``loans`` and ``opening_balance`` by state on one snapshot date and on the next, ``month_end``.

    Loans in the last snapshot have no next date, so they appear with a null ``month_end``.
    """
    state = coalesce(dpd_bucket(), lit(UNKNOWN)).alias("state")
    next_step = col("step") + 1
    return (
        build_loan_snapshots(
            loans_df, changes_df, snapshot_dates, state, "outstanding_balance"
        )
        .select("records", posexplode("records").alias("step", "record"))
        .filter(col("record").isNotNull())
        .groupBy(
            get(lit(list(snapshot_dates)), next_step).alias("month_end"),
            col("record.state").alias("from_bucket"),
            coalesce(get("records", next_step)["state"], lit(CLOSED)).alias(
                "to_bucket"
            ),
        )
        .agg(
            count("*").alias("loans"),
            sum_or_zero(nan_to_null("record.outstanding_balance")).alias(
                "opening_balance"
            ),
        )
    )


def project_state_counts(transitions_df: DataFrame, months: int) -> DataFrame:
    """Project the expected loan count per state and month with a Markov chain.

    The output of ``count_state_transitions`` is pooled into one 7x7 transition matrix, which is then applied
    ``months`` times to the closing state distribution.
    """
    states = lit(list(STATES))
    # The closing distribution is stored in the same map as the transitions, under keys with no destination.
    destination = when(col("month_end").isNotNull(), col("to_bucket"))
    pooled_df = transitions_df.groupBy(
        concat_ws(">", "from_bucket", destination).alias("move")
    ).agg(F.sum("loans").cast("double").alias("loans"))
    counts_df = pooled_df.agg(
        map_from_entries(collect_list(struct("move", "loans"))).alias("counts")
    )

    def get_count(*key_parts: Column) -> Column:
        return zeroifnull(try_element_at("counts", concat_ws(">", *key_parts)))

    def get_probability(from_state: Column, to_state: Column) -> Column:
        from_state_total = array_total(
            transform(states, lambda state: get_count(from_state, state))
        )
        return coalesce(
            try_divide(get_count(from_state, to_state), from_state_total),
            (from_state == to_state).cast("double"),
        )

    def append_next_month(acc: Column, _: Column) -> Column:
        distribution = element_at(acc, -1)
        inflows = transform(
            "chances_into",
            lambda probabilities: zip_with(
                distribution, probabilities, lambda n, p: n * p
            ),
        )
        return array_append(acc, transform(inflows, array_total))

    transition_matrix = transform(
        states,
        lambda to_state: transform(
            states, lambda from_state: get_probability(from_state, to_state)
        ),
    )
    initial_projection = array(transform(states, lambda state: get_count(state))).cast(
        "array<array<double>>"
    )
    projection = aggregate(
        array_repeat(lit(0), months), initial_projection, append_next_month
    )
    return (
        counts_df.withColumn("chances_into", transition_matrix)
        .select(posexplode(projection).alias("months_ahead", "mix"))
        .select(
            "months_ahead",
            explode(map_from_arrays(states, "mix")).alias("state", "expected_loans"),
        )
    )


def month_end_vintages(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = bank.AS_OF_DATE,
    months: int = OBSERVED_MONTHS,
) -> DataFrame:
    """Track the non-performing balance at each month end by country and year of disbursement."""
    return compute_vintage_metrics(
        *read_tables(spark, data_dir, LOANS, LOAN_CHANGES),
        month_end_dates(as_of, months),
    )


def roll_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = bank.AS_OF_DATE,
    months: int = OBSERVED_MONTHS,
) -> DataFrame:
    """Measure how loans move between delinquency buckets from one month end to the next."""
    transitions_df = count_state_transitions(
        *read_tables(spark, data_dir, LOANS, LOAN_CHANGES),
        month_end_dates(as_of, months),
    )
    from_bucket_total = F.sum("loans").over(
        Window.partitionBy("month_end", "from_bucket")
    )
    return transitions_df.filter(col("month_end").isNotNull()).withColumn(
        "roll_rate", col("loans") / from_bucket_total
    )


def delinquency_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = bank.AS_OF_DATE,
    months: int = OBSERVED_MONTHS,
    months_ahead: int = 12,
) -> DataFrame:
    """Project the loan book's delinquency distribution by repeatedly applying the observed monthly transition rates."""
    transitions_df = count_state_transitions(
        *read_tables(spark, data_dir, LOANS, LOAN_CHANGES),
        month_end_dates(as_of, months),
    )
    return project_state_counts(transitions_df, months_ahead)

"""Tests for as-of and overlap joins against brute force. A hot key has half the rows, so it spans several partitions."""

import operator
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from caudal import jobs
from caudal.operators.asof import asof_join
from caudal.operators.combine import lookup
from caudal.operators.intervals import (
    Span,
    merge_intervals,
    overlap_join,
    with_overlap_stats,
    with_interval_sums,
)
from caudal.operators.running import running_aggregates
from tests.support import (
    NAN,
    get_executed_plan,
    make_df,
    make_session,
    collect_tuples,
    write_tables,
)

KEYS = ["hot"] * 4 + ["a", "A", "", None]
SPANS_SCHEMA = "id int, key string, begins int, ends int, weight bigint"


def make_span(prefix: str = "") -> Span:
    return Span(col(f"{prefix}begins"), col(f"{prefix}ends"))


def random_spans(seed: int, count: int, lengths: list[int]) -> list[tuple]:
    rng = random.Random(seed)
    starts = [rng.randrange(-300, 300) for _ in range(count)]
    rows = [
        (
            rng.choice(KEYS),
            start,
            start + rng.choice(lengths),
            rng.choice([None, -5, 1, 70]),
        )
        for start in starts
    ]
    return [
        (i, *row)
        for i, row in enumerate(
            [*rows, *rows[:9], ("a", None, 5, 1), ("a", 5, None, 1)]
        )
    ]


def numbers(row: tuple) -> set[int]:
    return set() if None in row[2:4] else set(range(row[2], row[3] + 1))


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_sums_carry_across_partitions(cluster, inclusive):
    rows = [(KEYS[i % 8], i, i % 11 - 5) for i in range(400)]
    df = make_df(cluster, "key string, at int, value int", rows)
    summed_df = running_aggregates(
        df, ["key"], ["at"], {"value": F.sum}, inclusive=inclusive
    )
    expected = {}
    for key in set(KEYS):
        key_rows = [row for row in rows if row[0] == key]
        totals = list(accumulate(value for _, _, value in key_rows))
        expected |= dict(
            zip(
                [time for _, time, _ in key_rows],
                totals if inclusive else [None, *totals[:-1]],
                strict=True,
            )
        )
    assert dict(collect_tuples(summed_df, "at", "value")) == expected


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"inclusive": False, "tolerance": 7},
        {"direction": "forward"},
        {"direction": "forward", "inclusive": False},
        {"direction": "nearest"},
        {"direction": "nearest", "inclusive": False, "tolerance": 7},
    ],
    ids=str,
)
def test_asof_join_matches_nearest_report_per_key(cluster, options):
    rng = random.Random(4)
    events = [
        (i, rng.choice([*KEYS, "silent"]), rng.choice([None, *range(-99, 99)]))
        for i in range(900)
    ]
    report_keys = {
        (rng.choice(KEYS), rng.choice([None, *range(-90, -60), *range(80, 90)]))
        for _ in range(40)
    }
    reports = [
        (key, time, rng.choice([None, 1, 2]))
        for key, time in sorted(report_keys, key=str)
    ]

    def find_nearest_report(key: str | None, time: int | None) -> tuple:
        distance_fn = {"forward": operator.neg, "nearest": abs}.get(
            options.get("direction"), operator.pos
        )
        min_distance = 0 if options.get("inclusive", True) else 1
        key_reports = [
            row[1:]
            for row in reports
            if row[0] == key and None not in (key, time, row[1])
        ]
        candidates = [
            row
            for row in key_reports
            if min_distance
            <= distance_fn(time - row[0])
            <= options.get("tolerance", 999)
        ]
        return min(
            candidates,
            key=lambda row: (abs(time - row[0]), row[0]),
            default=(None, None),
        )

    events_df = make_df(cluster, "id int, key string, at int", events)
    reports_df = make_df(cluster, "key string, since int, value int", reports)
    joined_df = asof_join(events_df, reports_df, ["key"], "at", "since", **options)
    assert collect_tuples(joined_df) == [
        (*event, *find_nearest_report(*event[1:])) for event in events
    ]


def test_keyless_asof_join_applies_date_tolerance_without_shuffling_events(spark):
    events_df = make_df(
        spark, "day date", [(date(2026, 1, day),) for day in (1, 2, 2, 4, 5)]
    )
    reports_df = make_df(spark, "since date", [(date(2026, 1, 2),)])
    joined_df = asof_join(
        events_df, reports_df, [], "day", "since", tolerance=timedelta(days=2)
    )
    assert [since is not None for _, since in collect_tuples(joined_df)] == [
        False,
        True,
        True,
        True,
        False,
    ]
    assert "hashpartitioning" not in get_executed_plan(joined_df)
    with pytest.raises(ValueError, match="both have"):
        asof_join(events_df, events_df, [], "day", "day")
    with pytest.raises(ValueError, match="direction"):
        asof_join(events_df, reports_df, [], "day", "since", direction="sideways")


def test_asof_tolerance_uses_elapsed_time_across_dst_transitions(spark):
    session = make_session(spark, {"spark.sql.session.timeZone": "America/New_York"})
    spring = datetime(2025, 3, 9, 6, tzinfo=UTC)
    autumn = datetime(2025, 11, 2, 5, tzinfo=UTC)
    events = [
        (1, spring + timedelta(hours=2)),
        (2, autumn + timedelta(hours=2, microseconds=1)),
    ]
    events_df = make_df(session, "id int, at timestamp", events)
    reports_df = make_df(
        session,
        "since timestamp, season string",
        [(spring, "spring"), (autumn, "autumn")],
    )
    joined_df = asof_join(
        events_df, reports_df, [], "at", "since", tolerance=timedelta(hours=2)
    )
    assert collect_tuples(joined_df, "id", "season") == [(1, "spring"), (2, None)]


@pytest.mark.parametrize("bin_width", [None, 1, 16, 10_000])
def test_overlap_join_returns_each_pair_once_for_any_bin_width(cluster, bin_width):
    left, right = (
        random_spans(seed, 150, [-1, 0, 0, 1, 15, 16, 200]) for seed in (1, 2)
    )
    right_df = make_df(cluster, SPANS_SCHEMA, right).toDF(
        "other", "key", "other_begins", "other_ends", "other_weight"
    )
    pairs_df = overlap_join(
        make_df(cluster, SPANS_SCHEMA, left),
        right_df,
        ["key"],
        make_span(),
        make_span("other_"),
        bin_width,
    )
    same_key_pairs = [
        (a, b) for a in left for b in right if a[1] is not None and a[1] == b[1]
    ]
    expected = [(a[0], b[0]) for a, b in same_key_pairs if numbers(a) & numbers(b)]
    assert collect_tuples(pairs_df, "id", "other") == expected
    assert "NestedLoop" not in get_executed_plan(
        pairs_df
    ) and "Cartesian" not in get_executed_plan(pairs_df)


def test_overlap_join_handles_mixed_point_and_unbounded_intervals(cluster):
    rng = random.Random(8)
    min_long = -(2**63)
    max_long = 2**63 - 1

    def generate_intervals() -> list[tuple]:
        starts = [
            rng.randrange(-(8**power), 8**power)
            for power in range(20)
            for _ in range(6)
        ]
        sampled = [
            (start, start + 8 ** rng.randrange(20) + rng.choice([-2, -1, 0]))
            for start in starts
        ]
        edge_cases = [
            (min_long, max_long),
            (min_long, min_long),
            (max_long, max_long),
            (5, max_long),
            (min_long, -5),
        ]
        return [(i, *bounds) for i, bounds in enumerate(sampled + edge_cases)]

    left = generate_intervals()
    right = generate_intervals()
    schema = "id int, begins bigint, ends bigint"
    left_df = make_df(cluster, schema, left)
    right_df = make_df(cluster, schema, right).toDF("other", "its_begins", "its_ends")
    expected = [
        (a[0], b[0]) for a in left for b in right if max(a[1], b[1]) <= min(a[2], b[2])
    ]
    assert (
        collect_tuples(
            overlap_join(left_df, right_df, [], make_span(), make_span("its_")),
            "id",
            "other",
        )
        == expected
    )
    assert overlap_join(
        left_df, right_df.limit(0), [], make_span(), make_span("its_")
    ).isEmpty()


def test_unbounded_interval_does_not_cause_join_explosion(cluster):
    """Each side has 5,000 point intervals and one effectively unbounded interval, all in one group."""
    df = cluster.range(5_001).selectExpr(
        "id AS begins", f"if(id = 0, {2**62}, id) AS ends"
    )
    with mock.patch("caudal.operators.intervals.lookup", wraps=lookup) as lookup_spy:
        pairs_df = overlap_join(
            df, df.toDF("its_begins", "its_ends"), [], make_span(), make_span("its_")
        )
    assert pairs_df.count() == 3 * 5_000 + 1
    assert all(
        input_df.count() < 2.1 * 5_000 for input_df in lookup_spy.call_args.args[:2]
    )
    assert lookup(*lookup_spy.call_args.args).count() < 3.1 * 5_000


@pytest.mark.parametrize("gap", [0, 6])
def test_intervals_within_gap_are_merged(cluster, gap):
    rows = random_spans(3, 200, [-1, 0, 0, 0, 1, 3, 30])
    expected = []
    for _, key, start, end, _ in sorted(
        filter(numbers, rows), key=lambda row: (row[1] is not None, row[1:3])
    ):
        if expected and expected[-1][0] == key and start - expected[-1][2] <= gap:
            expected[-1] = (key, expected[-1][1], max(expected[-1][2], end))
        else:
            expected.append((key, start, end))
    assert (
        collect_tuples(
            merge_intervals(
                make_df(cluster, SPANS_SCHEMA, rows), ["key"], make_span(), gap
            )
        )
        == expected
    )


def test_overlap_stats_match_brute_force(cluster):
    rows = random_spans(5, 300, [-1, 0, 1, 15, 200])
    expected = []
    valid_rows = [row for row in rows if row[1] is not None and numbers(row)]
    for row in valid_rows:
        others = [
            other for other in valid_rows if other[1] == row[1] and other is not row
        ]
        overlap_lengths = [len(numbers(row) & numbers(other)) for other in others]
        weights = [other[4] or 0 for other in others if row[2] in numbers(other)]
        expected.append(
            (
                *row,
                sum(map(bool, overlap_lengths)),
                sum(overlap_lengths),
                len(weights),
                sum(weights),
            )
        )
    assert (
        collect_tuples(
            with_overlap_stats(
                make_df(cluster, SPANS_SCHEMA, rows),
                ["key"],
                make_span(),
                col("weight"),
            )
        )
        == expected
    )


def test_interval_sums_match_brute_force(cluster):
    rows = random_spans(6, 200, [-1, 0, 1, 15, 200])
    events = random_spans(7, 900, [0])
    expected = []
    for row in rows:
        covered_points = set() if row[1] is None else numbers(row)
        weights = [
            event[4] or 0
            for event in events
            if event[1] == row[1] and event[2] in covered_points
        ]
        expected.append((*row, len(weights), sum(weights)))
    measures = {"events": lit(1), "total": col("weight")}
    input_dfs = make_df(cluster, SPANS_SCHEMA, rows), make_df(
        cluster, SPANS_SCHEMA, events
    )
    assert (
        collect_tuples(
            with_interval_sums(
                *input_dfs, ["key"], make_span(), col("begins"), measures
            )
        )
        == expected
    )


def test_interval_sums_avoid_pairwise_join_on_hot_key(spark):
    skewed_df = spark.range(200_000).selectExpr(
        "'one' AS key", "id AS begins", "id + 200000 AS ends"
    )
    totals_df = with_interval_sums(
        skewed_df, skewed_df, ["key"], make_span(), col("begins"), {"events": lit(1)}
    )
    assert collect_tuples(
        totals_df.select(col("events") + col("begins")).distinct()
    ) == [(200_000,)]


def test_overlap_stats_avoid_pairwise_join_on_hot_key(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "'one' AS key", "id % 1000 AS begins", "5000 AS ends"
    )
    assert collect_tuples(
        with_overlap_stats(skewed_df, ["key"], make_span(), lit(1))
        .select("overlaps")
        .distinct()
    ) == [(299_999,)]


def test_concurrent_loans_known_values(spark, tmp_path):
    def make_loan(
        loan_id: str,
        start_day: int,
        end_day: int,
        amount: float | None,
        customer_id: str | None = "C",
    ) -> dict:
        term = {
            "disbursement_date": date(2025, 1, start_day),
            "maturity_date": date(2025, 1, end_day),
        }
        return {
            "loan_id": loan_id,
            "customer_id": customer_id,
            "original_amount": amount,
            **term,
        }

    loans = [
        make_loan("A", 1, 11, 1.005),
        make_loan("B", 1, 4, NAN),
        make_loan("C", 4, 20, 10.0),
        make_loan("D", 20, 21, 5.0),
    ]
    loans += [
        make_loan("withdrawn", 1, 30, 1.0),
        make_loan("withdrawn", 9, 9, 1.0),
        make_loan("nobody's", 1, 30, 1.0, None),
    ]
    assert collect_tuples(
        jobs.concurrent_loans(
            spark, write_tables(tmp_path, fact_cartera_creditos=loans)
        )
    ) == [
        ("A", "C", 2, 3 + 7, 1, 0),
        ("B", "C", 1, 3, 1, Decimal("1.01")),
        ("C", "C", 1, 7, 1, Decimal("1.01")),
        ("D", "C", 0, 0, 0, 0),
    ]


def test_transactions_asof_kpis_known_values(spark, tmp_path):
    reports = [
        ("ni", 5, 100.0, 0.1),
        ("NI", 8, 1.0, 0.2),
        ("NI", 8, 200.0, NAN),
        ("NI", 9, 300.0, 1.5),
    ]
    data_dir = write_tables(
        tmp_path,
        dim_paises=[{"country_code": "NI", "country_name": "Nicaragua"}],
        dim_clientes=[
            {"customer_id": row[0], "country_code": row[2:]}
            for row in ("A NI", "A CR", "B ni")
        ],
        fact_kpis_diarios=[
            {
                "country_code": code,
                "kpi_date": date(2025, 1, day),
                "total_portfolio": portfolio,
                "npl_ratio": ratio,
            }
            for code, day, portfolio, ratio in reports
        ],
        fact_transacciones=[
            {"customer_id": customer_id, "transaction_date": day and date(2025, 1, day)}
            for customer_id, day in [
                ("A", 4),
                ("A", 5),
                ("A", 31),
                ("A", None),
                ("B", 31),
            ]
        ],
    )
    actual = collect_tuples(
        jobs.transactions_asof_kpis(spark, data_dir),
        "row_id",
        "total_portfolio",
        "npl_ratio",
        "age_days",
    )
    unmatched = (None, None, None)
    assert [row[1:] for row in actual] == [
        unmatched,
        (100, 0.1, 0),
        (200, None, 23),
        unmatched,
        unmatched,
    ]


def test_loan_payment_cover_known_values(spark, tmp_path):
    """The window is 6 to 20 January. Loan A is active throughout, B from the 10th to the 14th, and C has already matured."""
    loan_specs = [("A", 1, 31, 100.0), ("B", 10, 15, NAN), ("C", 1, 6, 1.0)]
    cash_flows = [
        ("T1", 5, "Crédito", 9.0),
        ("T2", 6, "Crédito", 70.0),
        ("T3", 14, "Pago", 1.005),
    ]
    cash_flows += [("T4", 15, "Crédito", 9.0), ("T4", 15, "Crédito", 30.0)]
    cash_flows += [
        ("T5", 20, None, 9.0),
        ("T6", 21, "Pago", 9.0),
        ("T7", 10, "Crédito", -9.0),
    ]
    loans = [
        {"loan_id": loan_id, "customer_id": "C", "monthly_payment": payment}
        | {
            "disbursement_date": date(2025, 1, start_day),
            "maturity_date": date(2025, 1, end_day),
        }
        for loan_id, start_day, end_day, payment in loan_specs
    ]
    transactions = [
        {"transaction_id": transaction_id, "customer_id": "C", "status": "Aprobada"}
        | {
            "transaction_date": date(2025, 1, day),
            "transaction_type": transaction_type,
            "amount": amount,
        }
        for transaction_id, day, transaction_type, amount in cash_flows
    ]
    data_dir = write_tables(
        tmp_path, fact_cartera_creditos=loans, fact_transacciones=transactions
    )
    assert collect_tuples(
        jobs.loan_payment_cover(
            spark, data_dir, as_of=date(2025, 1, 20), window_days=15
        )
    ) == [
        ("A", "C", 15, 4, 100, Decimal("1.01"), 100 / 50),
        ("B", "C", 5, 1, 0, Decimal("1.01"), None),
    ]


def test_aml_pass_through_known_values(spark, tmp_path):
    """B receives two simultaneous transfers and forwards exactly 80% of the larger. C's outflows fall outside the window."""
    transfers = [
        ("A", "B", 0, 5_000),
        ("A", "B", 0, 10_000),
        ("B", "X", 1, 4_000),
        ("B", "Y", 72, 4_000),
    ]
    transfers += [
        ("A", "B", 2, 4_999),
        ("B", "B", 3, 9_000),
        ("B", "X", 3, -50),
        ("B", None, 3, 50),
    ]
    transfers += [("A", "C", 5, 5_000), ("C", "X", 5, 4_500), ("C", "X", 78, 4_500)]
    entries = [
        {
            "entry_id": entry_id,
            "customer_id": payer,
            "counterparty_id": payee,
            "amount": Decimal(amount),
        }
        | {"posted_at": datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hour)}
        for entry_id, (payer, payee, hour, amount) in enumerate(transfers)
    ]
    result_df = jobs.aml_pass_through(
        spark, write_tables(tmp_path, core_movimientos=entries + entries[:3])
    )
    assert collect_tuples(
        result_df,
        "entry_id",
        "customer_id",
        "received",
        "transfers_out",
        "passed_on",
        "is_alert",
    ) == [
        (0, "B", 5_000, 0, 0, False),
        (1, "B", 10_000, 2, 8_000, True),
        (8, "C", 5_000, 0, 0, False),
    ]


def test_cross_default_periods_known_values(spark, tmp_path):
    """X's loan A cures on day 10 and defaults again on day 40. On day 50, X's loan B is transferred to Y, who is current."""

    def day(offset: int) -> date:
        return date(2026, 4, 30) + timedelta(offset)

    snapshot = [
        ("A", "X", 91),
        ("B", "X", 90),
        ("unknown", "X", -1),
        ("C", "Y", 0),
        ("D", None, 200),
        ("E", None, 0),
    ]
    updates = [
        ("B", "X", 3, 5),
        ("A", "X", 0, 10),
        ("A", "X", 95, 40),
        ("B", "Y", 0, 50),
    ]
    columns = ["loan_id", "customer_id", "days_past_due"]
    loans = [dict(zip(columns, loan, strict=True)) for loan in snapshot]
    changes = [
        dict(zip(columns, loan, strict=True), op="U", effective_date=day(offset))
        for *loan, offset in updates
    ]
    data_dir = write_tables(
        tmp_path, fact_cartera_creditos=loans, cambios_cartera=changes
    )
    assert collect_tuples(
        jobs.cross_default_periods(spark, data_dir, probation_days=29)
    ) == [
        ("A", "X", day(0), day(10), day(39)),
        ("B", "X", day(0), day(0), day(39)),
        ("B", "X", day(40), day(40), day(50)),
    ]
    merged_periods = [
        ("A", "X", day(0), day(10), day(40)),
        ("B", "X", day(0), day(0), day(50)),
    ]
    assert (
        collect_tuples(jobs.cross_default_periods(spark, data_dir, probation_days=30))
        == merged_periods
    )
    assert collect_tuples(
        jobs.cross_default_periods(spark, data_dir, as_of=day(50))
    ) == [("B", "X", day(50), day(50), None)]

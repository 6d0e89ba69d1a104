from collections import Counter, defaultdict
from itertools import groupby, pairwise, permutations, zip_longest
from random import Random

import pytest

from sessionlens.graph import trails
from sessionlens.graph.trails import order_trails
from sessionlens.operators.funds import trace_funds
from sessionlens.operators.ledger import (
    CREDIT,
    DEBIT,
    with_account_position,
    get_valid_entries,
)
from sessionlens.plans.reuse import materialize_measured
from sessionlens.queries import shared_sql
from sessionlens.queries.ledger import ledger_chain_order, ledger_sequence_job
from tests.comparing import assert_rows_equal, connect_duckdb
from tests.rows import make_df, write_tables

TRAIL_EDGE_SCHEMA = dict.fromkeys(["group", "src", "dst", "payload"], "bigint")


def make_booking(direction, amount, balance, time="123237", day="20240107"):
    return "01", "a", direction, amount, balance, day, time


def is_chain(edges):
    return all(first[1] == second[0] for first, second in pairwise(edges))


def assert_ordered_trail(numbered_edges):
    """Assert that one group's (position, src, dst) edges are numbered 1..n and form a trail in that order."""
    assert sorted(position for position, *_ in numbered_edges) == list(
        range(1, len(numbered_edges) + 1)
    )
    assert is_chain([edge for _, *edge in sorted(numbered_edges)])


def test_orders_same_second_bookings_by_balance_and_rejects_invalid_entries(
    spark, tmp_path
):
    ordered_bookings = [
        make_booking(CREDIT, 100.0, 3700.0, "93005"),
        make_booking(CREDIT, 60.66, 3760.66, "093005"),
        make_booking(CREDIT, 0.34, 3761.0, "93005"),
        make_booking(DEBIT, 1000.0, 2761.0),
        make_booking(DEBIT, 60.66, 2701.34),
        make_booking(DEBIT, 60.66, 2701.34),
        make_booking(CREDIT, 1.0, 5.0),
    ]
    invalid_by_reason = {
        "missing_value": make_booking(CREDIT, None, 1.0),
        "bad_direction": make_booking("?", 1.0, 1.0),
        "bad_date": make_booking(CREDIT, 1.0, 1.0, day="20240230"),
        "bad_time": make_booking(CREDIT, 1.0, 1.0, time="9:30"),
    }
    data_dir = write_tables(
        tmp_path / "in",
        ledger_entry=[*reversed(ordered_bookings), *invalid_by_reason.values()],
    )

    sequenced = ledger_sequence_job(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        sequenced.select("position", "zhye"),
        [(position, row[4]) for position, row in enumerate(ordered_bookings, 1)],
    )
    rejected = spark.read.parquet(str(tmp_path / "unusable_entries"))
    assert_rows_equal(
        rejected, [(*row, reason) for reason, row in invalid_by_reason.items()]
    )


def test_orders_edges_if_and_only_if_eulerian_trail_exists(spark):
    rng = Random(0)
    groups = [
        [(rng.randrange(4), rng.randrange(4)) for _ in range(rng.randint(1, 6))]
        for _ in range(150)
    ]
    groups += [[(0, 1), (1, 0), (2, 3), (3, 2)], [(0, 0)] * 5]
    has_trail = [any(map(is_chain, permutations(edges))) for edges in groups]
    for num_vertices in (3, 40):
        groups.append(sorted(pairwise(rng.choices(range(num_vertices), k=200))))
        has_trail.append(True)

    rows = [
        (group, *edge, index)
        for group, edges in enumerate(groups)
        for index, edge in enumerate(edges)
    ]
    numbered_edges = defaultdict(list)
    for group, index, position in order_trails(
        make_df(spark, TRAIL_EDGE_SCHEMA, rows)
    ).collect():
        numbered_edges[group].append((position, *groups[group][index]))

    for group, edges in enumerate(groups):
        assert len(numbered_edges[group]) == len(edges)
        if has_trail[group]:
            assert_ordered_trail(numbered_edges[group])
        else:
            assert {position for position, *_ in numbered_edges[group]} == {None}


def test_converged_groups_are_excluded_from_later_iterations(spark, monkeypatch):
    row_counts = []

    def materialize_spy(df, **metrics):
        materialized, metric_values = materialize_measured(df, **metrics)
        row_counts.append(materialized.count())
        return materialized, metric_values

    monkeypatch.setattr(trails, "materialize_measured", materialize_spy)
    edges = spark.range(20_000).selectExpr(
        "IF(id < 1000, -1, id div 2) AS group",
        "id AS src",
        "id + 1 AS dst",
        "id AS payload",
    )

    actual = order_trails(edges).drop("group")

    assert_rows_equal(
        actual,
        [
            (index, index + 1 if index < 1000 else index % 2 + 1)
            for index in range(20_000)
        ],
    )
    first_count, *later_counts, _ = row_counts
    # Every path has one extra edge at its end.
    assert (
        first_count == 20_000 + 9501
        and len(later_counts) == 4
        and max(later_counts) <= 1001
    )


def test_trace_funds_matches_per_cent_fifo_allocation(spark):
    rng = Random(5)
    rows = [
        (
            "01",
            str(account),
            rng.choice([CREDIT, DEBIT]),
            rng.randint(-1, 4) / 100,
            rng.randint(-4, 4) / 100,
        )
        + (f"202401{rng.randint(1, 9):02}", "120000")
        for account in range(150)
        for _ in range(1 + account % 12)
    ]
    sequenced = with_account_position(
        get_valid_entries(make_df(spark, "ledger_entry", rows))
    )
    expected = Counter()
    for account, entries in groupby(sorted(sequenced.collect()), lambda row: row[:2]):
        cents = {CREDIT: [], DEBIT: []}
        for row in entries:
            if row.position == 1:
                opening_balance = round(
                    100 * (row.zhye - (row.jyje if row.jdbz == CREDIT else -row.jyje))
                )
                cents[CREDIT if opening_balance > 0 else DEBIT] += [(0, None)] * abs(
                    opening_balance
                )
            cents[row.jdbz] += [(row.position, row.txn_date)] * round(100 * row.jyje)
        for (credit_pos, credit_date), (debit_pos, debit_date) in zip_longest(
            cents[CREDIT], cents[DEBIT], fillvalue=(None, None)
        ):
            expected[
                (*account, credit_pos, debit_pos),
                credit_date and debit_date and (debit_date - credit_date).days,
            ] += 1

    actual = trace_funds(sequenced, block_entries=3)

    assert_rows_equal(
        actual, [(*pair, amount, days) for (pair, days), amount in expected.items()]
    )


def has_eulerian_trail(edges):
    degree_imbalance = Counter(src for src, _ in edges)
    degree_imbalance.subtract(dst for _, dst in edges)
    visited = set(edges[0])
    for _ in edges:
        visited |= {vertex for edge in edges if visited & set(edge) for vertex in edge}
    return sum(map(abs, degree_imbalance.values())) <= 2 and visited == set(
        degree_imbalance
    )


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_chains_same_second_credits_and_debits_when_possible(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = ledger_chain_order(spark, data_dir).collect()
    mixed_direction_sql = f"""
        WITH {shared_sql.ENTRIES_CTE}
        SELECT DISTINCT org_no, hqckzh, txn_date, txn_time, jdbz, (jyje * 100)::BIGINT, (zhye * 100)::BIGINT
        FROM entries QUALIFY count(DISTINCT jdbz) OVER (PARTITION BY org_no, hqckzh, txn_date, txn_time) = 2"""
    assert_rows_equal(
        [row[:7] for row in rows],
        connect_duckdb(data_dir).sql(mixed_direction_sql).fetchall(),
    )

    groups = defaultdict(list)
    for row in rows:
        assert row.chainable == (row.position is not None)
        opening_balance = row.balance_cents + (
            row.amount_cents if row.jdbz == DEBIT else -row.amount_cents
        )
        groups[row[:4], row.chainable].append(
            (row.position, opening_balance, row.balance_cents)
        )
    assert {chainable for _, chainable in groups} == {True, False}
    for (_, chainable), numbered_edges in groups.items():
        assert chainable == has_eulerian_trail([edge for _, *edge in numbered_edges])
        if chainable:
            assert_ordered_trail(numbered_edges)

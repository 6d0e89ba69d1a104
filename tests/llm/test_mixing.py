import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from sessionlens.llm.mixing import (
    Budget,
    assign_positions,
    in_training_order,
    mix,
    round_robin_schedules,
    schedule,
)
from sessionlens.plans.reuse import materialize
from tests.llm.corpus import (
    make_documents_df,
    get_executed_plan,
    split,
    with_conflicting_columns,
)

# The areas under these weight curves are 3, 1 and 2. The second stays at zero, then steps up halfway through.
ROTATING_SCHEDULES = (
    [(0, 6), (1, 0)],
    [(0, 0), (0.5, 0), (0.5, 2), (1, 2)],
    [(0, 0), (0.25, 4), (0.5, 2), (1, 1)],
)
SOURCES = ["B", "a", "é", "😀", None]


def generate_corpus() -> list[tuple]:
    rng = random.Random(5)
    sources = rng.choices(SOURCES, weights=[1, 20, 8, 30, 3], k=600)
    return [
        (doc_id, "w " * rng.randint(0, 40), source)
        for doc_id, source in enumerate(sources)
    ]


def reference_targets(sizes: dict, weights: dict) -> dict:
    targets = {}
    while True:
        uncapped_sources = [source for source in sizes if source not in targets]
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        capped_targets = {
            source: 2 * sizes[source]
            for source in uncapped_sources
            if scale * weights[source] > 2 * sizes[source]
        }
        if not capped_targets:
            return targets | {
                source: scale * weights[source] for source in uncapped_sources
            }
        targets |= capped_targets


def expected_cumulative_share(knots, position: float) -> float:
    midpoints = (np.arange(20_000) + 0.5) / 20_000
    weights = np.interp(midpoints, *zip(*knots))
    return weights[midpoints < position].sum() / weights.sum()


@pytest.fixture(scope="module")
def placed(spark) -> list:
    documents_df = make_documents_df(spark, generate_corpus())
    return assign_positions(
        documents_df, round_robin_schedules(documents_df, ROTATING_SCHEDULES)
    ).collect()


def test_sources_reach_their_capped_targets(placed):
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in generate_corpus():
        sizes[source] += len(split(text))
    for row in placed:
        sampled_sizes[row.source] += row["size"] * len(row.positions)
    targets = reference_targets(sizes, dict(zip(SOURCES, [3, 1, 2, 3, 1])))

    assert {row.source: row.source_size for row in placed} == sizes
    assert {row.source: row.target for row in placed} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, abs=20)
    assert {len(row.positions) for row in placed} == {0, 1, 2}


def test_positions_follow_inverse_cdf_of_schedule(placed):
    for row in placed:
        knots = ROTATING_SCHEDULES[SOURCES.index(row.source) % 3]
        quantiles = [
            (epoch * row.source_size + row.offset + row["size"] / 2) / row.target
            for epoch in range(2)
        ]
        assert [
            expected_cumulative_share(knots, position) for position in row.positions
        ] == pytest.approx(quantiles[: len(row.positions)], abs=1e-3)


def test_mix_is_sorted_by_position_regardless_of_partitioning(
    spark, placed, settings, like_a_cluster
):
    settings({"spark.sql.shuffle.partitions": 3})
    documents_df = with_conflicting_columns(
        make_documents_df(spark, generate_corpus()[::-1]), "epoch", "target", "stretch"
    ).repartition(4)

    mixed_df = mix(
        documents_df, round_robin_schedules(documents_df, ROTATING_SCHEDULES)
    )

    assert mixed_df.columns == documents_df.columns
    expected_order = sorted(
        (position, row.doc_id) for row in placed for position in row.positions
    )
    assert [row.doc_id for row in mixed_df.collect()] == [
        doc_id for _, doc_id in expected_order
    ]
    assert not any(
        keyword in get_executed_plan(mixed_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_handles_edge_case_rows_and_unscheduled_sources(spark):
    eligible_rows = [
        (1, "a b", "s"),
        (1, "a b", "s"),
        (None, "c", "s"),
        (2, "long " * 200_000, None),
    ]
    documents_df = make_documents_df(
        spark,
        [*eligible_rows, (3, None, "s"), (4, " ", "blank"), (5, "d", "unscheduled")],
    )
    schedules_df = round_robin_schedules(documents_df, ROTATING_SCHEDULES).where(
        "source IS DISTINCT FROM 'unscheduled'"
    )

    mixed_df = mix(documents_df, schedules_df, Budget(volume=10, max_epochs=3))

    assert Counter(map(tuple, mixed_df.collect())) == Counter(eligible_rows * 3)


def test_duplicate_and_null_schedules_do_not_oversample_documents(spark):
    documents_df = make_documents_df(spark, [(1, "a b", "s"), (2, "c d", None)])
    schedules_df = round_robin_schedules(documents_df, ROTATING_SCHEDULES)
    null_schedules_df = schedules_df.selectExpr("source", "NULL AS knots")

    mixed_df = mix(
        documents_df,
        schedules_df.union(schedules_df).union(null_schedules_df),
        Budget(volume=10, max_epochs=2),
    )

    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 2, 2: 2}


def test_empty_input_returns_empty_mix(spark):
    documents_df = make_documents_df(spark, [])
    assert (
        mix(
            documents_df, round_robin_schedules(documents_df, ROTATING_SCHEDULES)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "knots", [[(0, 1)], [(1, 1), (0, 1)], [(0, 1), (2, 1)], [(0, -1), (1, 1)]]
)
def test_rejects_invalid_schedules(knots):
    with pytest.raises(ValueError, match="schedule"):
        schedule(knots)


def test_tied_positions_are_ordered_by_source(spark):
    documents_df = make_documents_df(
        spark, [(1, "x", "b"), (2, "x", None), (3, "x", "a")]
    )
    mixed_df = mix(
        documents_df,
        round_robin_schedules(documents_df, [[(0, 1), (1, 1)]]),
        Budget(volume=2),
    )
    assert [row.source for row in mixed_df.collect()] == [None, "a", "b"] * 2


def test_sorts_texts_by_position_with_single_shuffle(spark, settings):
    settings({"spark.sql.shuffle.partitions": 40})
    documents_df = make_documents_df(
        spark, [*generate_corpus(), *[(7, "a repeated row", "a")] * 150]
    ).withColumn("number", expr("uuid()"))
    documents_df = materialize(documents_df)
    schedules_df = round_robin_schedules(documents_df, ROTATING_SCHEDULES)

    mixed_df = mix(documents_df, schedules_df)

    actual = mixed_df.collect()
    expected = in_training_order(assign_positions(documents_df, schedules_df)).collect()
    assert [(row.doc_id, row.source) for row in actual] == [
        (row.doc_id, row.source) for row in expected
    ]
    assert max(Counter(row.number for row in actual).values()) == 2
    assert (
        get_executed_plan(mixed_df).split("== Initial Plan ==")[0].count(" Exchange ")
        == 1
    )

from collections import defaultdict
from itertools import permutations
from random import Random

import pytest

from sessionlens.graph import feedback
from sessionlens.graph.feedback import feedback_links
from sessionlens.operators.guarantees import build_release_plan
from sessionlens.plans.iteration import NotConvergedError
from sessionlens.queries.guarantees import (
    GUARANTEE_CYCLE_JOB_SQL,
    guarantee_circle_release_job,
)
from tests.comparing import assert_rows_equal, connect_duckdb
from tests.graphs import (
    EDGE_SCHEMA,
    reference_components,
    random_graphs,
    reference_reachability,
    ring,
)
from tests.rows import make_df


def assert_valid_release_plan(plan):
    """Validate ``plan``, which has one (component, src, dst, amount, released) row per intra-component edge."""
    reachable = reference_reachability(
        [(src, dst) for _, src, dst, _, released in plan if not released]
    )
    edges_by_component = defaultdict(list)
    for component, src, dst, amount, released in plan:
        # No retained edge is on a cycle, and restoring any released edge would create one.
        assert (src in reachable.get(dst, ())) == released
        edges_by_component[component].append((src, amount, released))
    for edges in edges_by_component.values():
        released_amount = sum(amount for _, amount, released in edges if released)
        amounts = [edge[1] for edge in edges]
        assert released_amount <= sum(amounts) / 2 + 1e-6
        if len({src for src, *_ in edges}) == len(edges):
            assert released_amount == pytest.approx(min(amounts))


@pytest.mark.parametrize(
    ("pool", "trials_per_block"),
    [(18, 512), (8, 10)],
    ids=["one block", "several blocks"],
)
def test_removed_edges_form_minimal_feedback_arc_set(spark, pool, trials_per_block):
    rng = Random(4)
    edges = {*random_graphs(seed=4, graphs=60), *permutations(range(10, 10 + pool), 2)}
    component_by_vertex = {
        vertex: component_info
        for vertex, *component_info in reference_components(edges)
    }
    weighted_edges = [
        (src, dst, rng.randint(0, 9), *component_by_vertex[src])
        for src, dst in sorted(edges)
        if src != dst and component_by_vertex[src] == component_by_vertex[dst]
    ]
    schema = dict.fromkeys([*EDGE_SCHEMA, "weight", "component", "size"], "bigint")

    removed = set(
        map(
            tuple,
            feedback_links(
                make_df(spark, schema, weighted_edges), trials_per_block
            ).collect(),
        )
    )

    assert_valid_release_plan(
        [
            (component, src, dst, weight, (src, dst) in removed)
            for src, dst, weight, component, _ in weighted_edges
        ]
    )


def make_cycle_with_chords(spark, num_vertices, num_chords):
    """Build a single-component cycle with random chords and unique edge weights, as both rows and a DataFrame."""
    rng = Random(num_vertices)
    edges = sorted(
        {
            *ring(range(num_vertices)),
            *(tuple(rng.sample(range(num_vertices), 2)) for _ in range(num_chords)),
        }
    )
    rng.shuffle(edges)
    weighted_edges = [
        (*edge, weight, 0, num_vertices) for weight, edge in enumerate(edges)
    ]
    return weighted_edges, make_df(
        spark,
        dict.fromkeys([*EDGE_SCHEMA, "weight", "component", "size"], "bigint"),
        weighted_edges,
    )


def test_cycle_detection_runs_once_for_thousands_of_trials(spark, monkeypatch):
    (edge_rows, edges_df), search_calls, original_search = (
        make_cycle_with_chords(spark, 400, 4000),
        [],
        feedback.circle_members,
    )
    monkeypatch.setattr(
        feedback,
        "circle_members",
        lambda edges: search_calls.append(edges) or original_search(edges),
    )

    removed = set(map(tuple, feedback_links(edges_df).collect()))

    assert_valid_release_plan(
        [
            (0, src, dst, weight, (src, dst) in removed)
            for src, dst, weight, *_ in edge_rows
        ]
    )
    assert len(search_calls) == 1


@pytest.mark.parametrize(
    ("trials_per_block", "links_per_task"),
    [(512, 1), (10, 230)],
    ids=["a block", "halves"],
)
def test_component_exceeding_task_limit_produces_same_plan(
    spark, trials_per_block, links_per_task
):
    edge_rows, edges_df = make_cycle_with_chords(spark, 24, 300)
    assert len(edge_rows) > links_per_task
    assert_rows_equal(
        feedback_links(edges_df, trials_per_block, links_per_task),
        feedback_links(edges_df).collect(),
    )


def test_raises_if_plan_leaves_a_cycle(spark, monkeypatch):
    monkeypatch.setattr(
        feedback,
        "try_in_tasks",
        lambda edges, order: edges.select(*EDGE_SCHEMA).limit(0),
    )
    with pytest.raises(NotConvergedError):
        feedback_links(make_cycle_with_chords(spark, 4, 20)[1])


def test_long_cycle_releases_edge_with_smallest_total_amount(spark):
    rows = [(*edge, 5.0) for edge in ring(range(1500)) if edge[0] not in (7, 900)]
    rows += [
        (7, 8, 2.0),
        (7, 8, 2.0),
        (900, 901, 3.0),
        (900, 901, -9.0),
        (900, 901, None),
        (3, 3, 1.0),
        (3, -1, 1.0),
    ]
    plan = build_release_plan(make_df(spark, {**EDGE_SCHEMA, "amount": "double"}, rows))
    assert_rows_equal(plan.filter("released"), [(0, 900, 901, 3.0, True)])
    assert plan.count() == 1500


def test_guarantee_release_plan_is_valid_and_independent_of_row_order(
    spark, medium_dir, tmp_path
):
    plan = guarantee_circle_release_job(spark, medium_dir, str(tmp_path)).collect()

    cycle_edges_sql = f"FROM ({GUARANTEE_CYCLE_JOB_SQL}) WHERE src_id <> dst_id"
    expected_edges = connect_duckdb(medium_dir).sql(
        f"SELECT cycle_id, src_id, dst_id, sum(greatest(amount, 0)) {cycle_edges_sql} GROUP BY ALL"
    )
    assert_rows_equal([row[:4] for row in plan], expected_edges.fetchall())
    assert_valid_release_plan(plan)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "released_links")),
        [row[:4] for row in plan if row.released],
    )
    edges = (
        connect_duckdb(medium_dir)
        .sql(f"SELECT src_id, dst_id, amount {cycle_edges_sql} ORDER BY amount")
        .fetchall()
    )
    assert_rows_equal(
        build_release_plan(
            make_df(spark, {**EDGE_SCHEMA, "amount": "double"}, edges).repartition(3)
        ),
        plan,
    )

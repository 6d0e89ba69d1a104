from collections import Counter
from itertools import combinations, permutations
from random import Random

import pytest

from sessionlens.graph.communities import find_communities
from sessionlens.graph.components import strong_components, weak_components
from sessionlens.graph.cycles import short_cycles
from sessionlens.graph.forests import resolve_chains
from sessionlens.graph.paths import longest_paths, nearest_target
from sessionlens.graph.reach import estimate_reach
from sessionlens.operators.guarantees import find_cycle_edges
from sessionlens.plans.iteration import NotConvergedError
from sessionlens.queries.guarantees import guarantee_communities
from tests.comparing import assert_rows_equal, connect_duckdb
from tests.graphs import (
    EDGE_SCHEMA,
    path_edges,
    reference_components,
    random_graphs,
    reference_reachability,
    ring,
    to_undirected,
)
from tests.rows import make_df


@pytest.fixture(scope="module")
def many_small_graphs():
    return random_graphs(seed=0, graphs=400)


def test_strong_components_match_brute_force(spark, many_small_graphs):
    actual = strong_components(make_df(spark, EDGE_SCHEMA, many_small_graphs))
    assert_rows_equal(actual, reference_components(many_small_graphs))


def test_weak_components_match_brute_force(spark, many_small_graphs):
    actual = weak_components(make_df(spark, EDGE_SCHEMA, many_small_graphs))
    assert_rows_equal(actual, reference_components(to_undirected(many_small_graphs)))


def test_finds_cycle_edges_in_example_graph(spark):
    large_component = [(1, 2), (2, 3), (3, 7), (7, 3), (7, 4), (4, 5), (5, 1), (5, 7)]
    mutual_pair = [(6, 12), (12, 6), (12, 6)]
    acyclic_edges = [(7, 10), (9, 8), (9, 10), (8, 11)]
    edges = make_df(
        spark, EDGE_SCHEMA, large_component + mutual_pair + acyclic_edges
    ).selectExpr("*", "1.0D AS amount")
    expected = [(1, src, 1.0, dst) for src, dst in large_component] + [
        (6, src, 1.0, dst) for src, dst in mutual_pair
    ]
    assert_rows_equal(find_cycle_edges(edges), expected)


def test_components_converge_quickly_on_long_cycles_and_paths(spark):
    first = range(3000)
    bridge = range(2999, 6001)
    second = range(8999, 5999, -1)
    edges = make_df(spark, EDGE_SCHEMA, ring(first) + path_edges(bridge) + ring(second))
    expected = (
        [(v, 0, 3000) for v in first]
        + [(v, v, 1) for v in bridge[1:-1]]
        + [(v, 6000, 3000) for v in second]
    )
    assert_rows_equal(strong_components(edges, max_steps=30), expected)
    assert_rows_equal(
        weak_components(edges, max_steps=30),
        [(vertex, 0, 9000) for vertex in range(9000)],
    )


def test_strong_components_raises_when_not_converged(spark):
    with pytest.raises(NotConvergedError):
        strong_components(make_df(spark, EDGE_SCHEMA, ring(range(500))), max_steps=1)


def test_path_searches_converge_quickly_on_long_paths(spark):
    edges = make_df(spark, EDGE_SCHEMA, [*path_edges(range(1000, -1, -1)), (3, 0)])
    assert_rows_equal(
        longest_paths(edges, max_steps=12),
        [(vertex, vertex) for vertex in range(1, 1001)],
    )
    targets = make_df(spark, {"id": "bigint", "label": "bigint"}, [(0, 7)])
    expected = [
        (vertex, vertex if vertex < 3 else vertex - 2, 7) for vertex in range(1001)
    ]
    assert_rows_equal(nearest_target(edges, targets, max_steps=12), expected)


def test_reach_estimate_is_within_tolerance_and_converges_quickly(spark):
    rng = Random(1)
    random_edges = [(rng.randrange(1500), rng.randrange(1500)) for _ in range(4000)]
    edges = [
        *random_edges,
        *path_edges(range(1499, 1800)),
        (5000, 5000),
        (5001, 5002),
        (5001, 5002),
        *ring([5003, 5004]),
    ]
    out_degrees = Counter(src for src, dst in set(edges) if src != dst)
    reachable = reference_reachability(edges)

    actual = estimate_reach(make_df(spark, EDGE_SCHEMA, edges), max_steps=20).collect()

    assert {row.id: row.direct for row in actual} == out_degrees
    for vertex, out_degree, estimate in actual:
        exact_reach = len(reachable[vertex]) - 1
        assert (
            estimate >= out_degree and abs(estimate - exact_reach) <= 0.05 * exact_reach
        )


def test_resolves_deep_chains_and_flags_cycles(spark):
    chain = [(node, node - 1 if node else None) for node in range(130)]
    cyclic_chains = [(200, 200), (201, 200), *ring([210, 211, 212, 213])]
    nodes = make_df(
        spark,
        {"id": "bigint", "parent": "bigint"},
        [*chain, *cyclic_chains, (300, 999), (301, 300)],
    )
    expected = [(node, 0, node, False, 129 - node) for node in range(130)]
    expected += [(node, None, None, None, None) for node, _ in cyclic_chains] + [
        (300, 300, 0, True, 1),
        (301, 300, 1, True, 0),
    ]
    assert_rows_equal(resolve_chains(nodes), expected)


def test_lists_each_short_cycle_of_complete_graph_once(spark):
    edges = make_df(spark, EDGE_SCHEMA, permutations(range(5), 2)).selectExpr(
        "*", "10 * src + dst AS weight"
    )
    cycles = [
        path
        for size in (2, 3, 4)
        for path in permutations(range(5), size)
        if path[0] == min(path)
    ]
    assert_rows_equal(
        short_cycles(edges),
        [(list(path), min(10 * a + b for a, b in ring(path))) for path in cycles],
    )


def test_short_cycles_avoids_join_explosion_on_hub_vertex(spark):
    spokes = spark.range(1, 100_001)
    edges = spokes.selectExpr("0L AS src", "id AS dst").union(
        spokes.selectExpr("id", "0L")
    )
    assert short_cycles(edges.selectExpr("*", "1 AS weight")).count() == 100_000


class TestCommunities:
    def test_separates_loosely_connected_cliques(self, spark):
        edges = [
            *combinations(range(6), 2),
            *combinations(range(10, 16), 2),
            (5, 20),
            (20, 10),
            (30, 30),
        ]
        actual = {
            row.id: row.community
            for row in find_communities(make_df(spark, EDGE_SCHEMA, edges)).collect()
        }
        assert actual.pop(20) in (0, 10)
        assert actual == {
            **dict.fromkeys(range(6), 0),
            **dict.fromkeys(range(10, 16), 10),
            30: 30,
        }

    def test_caps_hub_community_size_regardless_of_partitioning(self, spark):
        star_edges = make_df(spark, EDGE_SCHEMA, [(0, leaf) for leaf in range(1, 200)])
        actual = find_communities(star_edges, always_allowed=1).collect()
        assert len(actual) == 200 and max(row.size for row in actual) == 50
        assert_rows_equal(
            find_communities(star_edges.repartition(5), always_allowed=1), actual
        )

    def test_guarantee_communities_have_high_modularity(self, spark, medium_dir):
        rows = guarantee_communities(spark, medium_dir).collect()
        communities = {row.company_id: row.community_id for row in rows}
        edges_sql = "SELECT DISTINCT least(src_code, dst_code), greatest(src_code, dst_code) FROM guarantee_edge"
        edges = (
            connect_duckdb(medium_dir)
            .sql(f"{edges_sql} WHERE src_code <> dst_code")
            .fetchall()
        )

        internal_edges = [(a, b) for a, b in edges if communities[a] == communities[b]]
        degree_sums = Counter(communities[vertex] for edge in edges for vertex in edge)
        modularity = len(internal_edges) / len(edges) - sum(
            (count / (2 * len(edges))) ** 2 for count in degree_sums.values()
        )
        assert modularity > 0.9
        assert max(row.community_size for row in rows) <= len(rows) / 4
        assert_rows_equal(
            rows,
            reference_components(
                to_undirected(internal_edges)
                + [(vertex, vertex) for vertex in communities]
            ),
        )

"""Tests for graph contraction, label propagation over stored edges, star rounds and the persisted component index."""

import re
from collections import Counter
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from sessionlens.graph import component_index, components
from sessionlens.graph.component_index import ComponentIndex
from sessionlens.graph.components import circle_members, strong_components
from sessionlens.graph.contraction import contract, expand, to_links, to_pairs
from sessionlens.graph.stars import orient_high_to_low, star_round
from sessionlens.graph.stored_links import StoredLinks
from sessionlens.operators.guarantees import simulate_hub_exits
from sessionlens.plans.reuse import tracking_tables
from sessionlens.queries import guarantees
from sessionlens.queries.index import get_reference_sql
from sessionlens.sources.folders import exists
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.graphs import (
    EDGE_SCHEMA,
    path_edges,
    reference_components,
    random_graphs,
    ring,
    to_undirected,
)
from tests.plans import get_final_plan
from tests.rows import make_df


def reference_cyclic_components(edges):
    return [row for row in reference_components(edges) if row[2] > 1]


def braided_cycle_edges(vertices):
    """Build a cycle with chords where every vertex has in-degree and out-degree 2, so none can be bypassed."""
    return [
        (vertex, vertices[(i + step) % len(vertices)])
        for i, vertex in enumerate(vertices)
        for step in (1, 2)
    ]


class TestContraction:
    def test_round_reduces_edge_count_and_is_reversible(self, spark):
        edges = random_graphs(seed=1, graphs=300)
        pairs = to_pairs(make_df(spark, EDGE_SCHEMA, edges))

        contracted = contract(pairs)

        assert contracted.count == contracted.pairs.count() < pairs.count() / 2
        core_labels = [
            (vertex, label)
            for vertex, label, _ in reference_components(
                to_links(contracted.pairs).collect()
            )
        ]
        expanded_labels = expand(
            contracted.bypassed,
            make_df(spark, {"id": "bigint", "label": "bigint"}, core_labels),
        ).collect()
        assert_rows_equal(
            reference_cyclic_components(to_undirected(core_labels + expanded_labels)),
            reference_cyclic_components(edges),
        )

    @pytest.mark.parametrize(
        "edges",
        [
            list(permutations(range(30), 2)),
            to_undirected([(0, leaf) for leaf in range(1, 500)]),
        ],
        ids=["pool", "hub"],
    )
    def test_bidirectional_edges_contract_in_one_round(self, spark, edges):
        assert contract(to_pairs(make_df(spark, EDGE_SCHEMA, edges))).count == 0

    def test_long_cycle_is_halved_even_with_sequential_ids(self, spark):
        assert (
            contract(to_pairs(make_df(spark, EDGE_SCHEMA, ring(range(5000))))).count
            < 2500
        )

    def test_label_propagation_runs_only_on_irreducible_core(self, spark, monkeypatch):
        edge_counts = []
        propagate_labels = components.lowest_both_ways
        monkeypatch.setattr(
            components,
            "lowest_both_ways",
            lambda *args: edge_counts.append(args[0].count())
            or propagate_labels(*args),
        )
        core_edges = [
            *braided_cycle_edges(range(1000)),
            (5, 1005),
            *braided_cycle_edges(range(1000, 1020)),
            (1010, 1030),
            *braided_cycle_edges(range(1020, 1040)),
        ]
        contractible_edges = [
            edge
            for vertex in range(1040)
            for edge in ring([vertex, 2000 + vertex, 4000 + vertex])
        ]

        members = circle_members(
            make_df(spark, EDGE_SCHEMA, core_edges + contractible_edges), max_steps=15
        ).collect()

        assert Counter((row.component, row.size) for row in members) == {
            (0, 3000): 3000,
            (1000, 60): 60,
            (1020, 60): 60,
        }
        assert edge_counts[0] == len(core_edges) and all(
            count < 100 for count in edge_counts[1:]
        )

    def test_handles_min_and_max_int64_vertex_ids(self, spark, like_a_cluster):
        edges = [*ring([-(2**63), 2**63 - 1, 0]), (0, -1), (-1, -1)]
        assert_rows_equal(
            strong_components(make_df(spark, EDGE_SCHEMA, edges)),
            reference_components(edges),
        )

    def test_guarantee_cycle_detection_has_bounded_job_count(self, spark, large_dir):
        sc = spark.sparkContext
        sc.setLocalProperty("spark.jobGroup.id", "circles")
        try:
            guarantees.guarantee_cycle_job(spark, large_dir).collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert 0 < len(sc.statusTracker().getJobIdsForGroup("circles")) < 60

    def test_cleans_up_intermediate_tables(self, spark):
        tables_before = spark.catalog.listTables()
        with tracking_tables() as created_tables:
            members = circle_members(
                make_df(spark, EDGE_SCHEMA, braided_cycle_edges(range(7)))
            )
        assert [
            table
            for table in created_tables
            if any(exists(spark, path) for path in table.inputFiles())
        ] == [members]
        assert members.count() == 7 and spark.catalog.listTables() == tables_before


@pytest.mark.usefixtures("like_a_cluster")
class TestStoredLinks:
    @pytest.fixture
    def links(self, spark):
        """Build a skewed graph where vertex 0 is the source of a third of the edges."""
        return spark.range(30_000).selectExpr(
            "IF(id % 3 = 0, 0, id) AS src", "id + 1 AS dst"
        )

    @pytest.mark.parametrize("links_per_bucket", [1000, 12_000, 100_000])
    def test_send_shuffles_messages_but_not_edges(self, spark, links, links_per_bucket):
        messages = spark.range(3).groupBy("id").agg(expr("min(10 * id) AS label"))

        received = StoredLinks(links, 30_000, links_per_bucket).send(messages)

        assert_rows_equal(
            received, links.filter("src < 3").selectExpr("dst", "10 * src")
        )
        edge_side_plan = re.search(
            r"(?s)Join.*?FileScan parquet [^\n]*sessionlens_scratch[^\n]*",
            get_final_plan(received),
        )[0]
        assert "Bucketed: true" in edge_side_plan and "Exchange" not in edge_side_plan

    def test_skewed_vertex_is_distributed_across_buckets(self, spark, links):
        received = StoredLinks(links, 30_000, links_per_bucket=1000).send(
            spark.range(1)
        )
        partition_sizes = Counter(
            partition_id
            for (partition_id,) in received.select(spark_partition_id()).collect()
        )
        assert (
            partition_sizes.total() == 10_000
            and max(partition_sizes.values()) < 30_000 / 8
        )


def test_star_round_reduces_dense_graph_to_one_edge_per_vertex(spark):
    edges = orient_high_to_low(make_df(spark, EDGE_SCHEMA, combinations(range(200), 2)))
    assert_rows_equal(
        star_round(edges).drop("changed"), [(vertex, 0) for vertex in range(1, 200)]
    )


class TestComponentIndex:
    @pytest.fixture
    def index(self, spark, tmp_path):
        return ComponentIndex(spark, str(tmp_path))

    def test_incremental_updates_match_full_recompute(self, spark, tmp_path, index):
        edges = random_graphs(seed=2, graphs=100)
        Random(3).shuffle(edges)
        first_batch = edges[: len(edges) // 2]
        second_batch = edges[len(edges) // 8 :]

        index.add(make_df(spark, EDGE_SCHEMA, first_batch))
        assert_rows_equal(index.members(), reference_cyclic_components(first_batch))
        index.add(make_df(spark, EDGE_SCHEMA, second_batch))
        assert_rows_equal(index.members(), reference_cyclic_components(edges))
        index.refresh(make_df(spark, EDGE_SCHEMA, [*second_batch, (0, 100), (100, 0)]))
        assert_rows_equal(
            ComponentIndex(spark, str(tmp_path)).members(),
            reference_cyclic_components([*second_batch, (0, 100), (100, 0)]),
        )

    def test_update_searches_condensed_graph_and_writes_only_changes(
        self, spark, index, monkeypatch
    ):
        cliques = [
            *permutations(range(40), 2),
            *permutations(range(50, 53), 2),
            *permutations(range(60, 90), 2),
        ]
        index.add(make_df(spark, EDGE_SCHEMA, [*cliques, *path_edges([7, 51, 61])]))
        searched_edges = []
        monkeypatch.setattr(
            component_index,
            "circle_members",
            lambda edges: searched_edges.extend(edges.collect())
            or circle_members(edges),
        )

        assert [
            index.add(make_df(spark, EDGE_SCHEMA, [(52, 9), (1, 2), (3, 3)]))
            for _ in range(2)
        ] == [1, 0]

        assert_rows_equal(searched_edges, [(0, 50), (50, 60), (50, 0)])
        assert_rows_equal(
            index.table.changes(1),
            [
                (52, 9, True, None),
                *((vertex, None, None, 0) for vertex in range(50, 53)),
            ],
        )

    def test_update_without_new_cross_component_edges_recomputes_only_components_with_deletions(
        self, spark, index, monkeypatch
    ):
        clique = list(permutations(range(20), 2))
        joined_cycles = [*ring([50, 51, 52]), *ring([52, 53, 54])]
        index.add(
            make_df(
                spark,
                EDGE_SCHEMA,
                [*clique[1:], *joined_cycles, (7, 51), (8, 51), (54, 60)],
            )
        )
        search_calls = []
        monkeypatch.setattr(
            component_index,
            "circle_members",
            lambda edges: search_calls.append(edges.collect()) or circle_members(edges),
        )

        assert (
            index.add(make_df(spark, EDGE_SCHEMA, clique))
            == index.remove(make_df(spark, EDGE_SCHEMA, [(7, 51), (7, 51), (9, 99)]))
            == 1
        )
        assert search_calls == []
        index.remove(make_df(spark, EDGE_SCHEMA, joined_cycles[:1]))

        assert_rows_equal(*search_calls, joined_cycles[1:])
        assert_rows_equal(
            index.members(), reference_cyclic_components([*clique, *joined_cycles[1:]])
        )

    def test_hub_removal_preserves_cycles_not_containing_hub(self, spark, index):
        hub_component = [
            *to_undirected([(5, 1), (5, 3), (5, 6)]),
            *ring([1, 2]),
            *ring([3, 4, 7]),
        ]
        edges = make_df(
            spark,
            EDGE_SCHEMA,
            [
                *hub_component,
                *ring([10, 11, 12]),
                *[(11, 12)] * 3,
                (12, 12),
                (12, 5),
                (20, 20),
            ],
        )
        assert_rows_equal(
            simulate_hub_exits(edges, index),
            [(1, 7, 5, 6, 2, 5, 3), (10, 3, 10, 2, 0, 0, 0)],
        )

    def test_uncommitted_update_is_ignored(self, spark, tmp_path, index):
        index.add(make_df(spark, EDGE_SCHEMA, [(1, 2)]))
        index.add(make_df(spark, EDGE_SCHEMA, [(2, 1)]))
        (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
        index.add(make_df(spark, EDGE_SCHEMA, [(2, 3)]))
        assert_rows_equal(index.links(), [(1, 2), (2, 3)])
        assert index.members().collect() == []

    def test_queries_reuse_same_index_version(self, spark, small_dir, tmp_path, index):
        for query in (
            guarantees.guarantee_strong_components,
            guarantees.edge_triplets,
            guarantees.guarantee_cycle_job,
        ):
            assert_matches_sql(
                query(spark, small_dir, index_dir=str(tmp_path)),
                get_reference_sql(query),
                small_dir,
            )
        assert len(index.table.versions()) == 1

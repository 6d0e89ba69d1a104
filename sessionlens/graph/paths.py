"""Longest and shortest paths.

Both algorithms relax all edges until convergence. Each vertex also keeps a shortcut along an existing path, which
doubles in length at every step, so a long chain takes a logarithmic number of steps rather than one per edge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_add

from sessionlens.graph.edges import (
    join_on_endpoint,
    disable_broadcast_if_large,
    to_simple_graph,
)
from sessionlens.plans.iteration import iterate_until_converged
from sessionlens.plans.reuse import materialize, materialize_counted
from sessionlens.plans.unions import union_by_name


def longest_paths(edges: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Return the longest path ``length`` from each non-sink vertex. The graph must be acyclic, ignoring self-loops."""
    links, edge_count = materialize_counted(to_simple_graph(edges))
    links = links.selectExpr("src", "dst", "1L AS span")

    def step(state: DataFrame) -> DataFrame:
        shortcuts = state.selectExpr("id AS src", "far AS dst", "length AS span")
        candidate_paths = join_on_endpoint(
            union_by_name([links, shortcuts]),
            "dst",
            disable_broadcast_if_large(state, edge_count),
        ).selectExpr("src AS id", "span + length AS length", "far")
        return (
            union_by_name(
                [
                    candidate_paths,
                    state.selectExpr("id", "length", "far", "length AS previous"),
                ]
            )
            .groupBy("id")
            .agg(
                expr("max(length) AS length"),
                expr("max_by(far, length) AS far"),
                expr("max(length) > max(previous) AS changed"),
            )
        )

    initial_state = (
        links.groupBy("src")
        .agg(F.max("span"), F.min("dst"))
        .toDF("id", "length", "far")
    )
    return iterate_until_converged(materialize(initial_state), step, max_steps).select(
        "id", "length"
    )


def nearest_target(
    edges: DataFrame, targets: DataFrame, max_steps: int | None = None
) -> DataFrame:
    """Return the nearest target's ``label`` and distance in ``hops`` for each vertex that can reach a target.

    ``targets`` has ``id`` and ``label`` columns. Ties are broken by the lowest label. A target is 0 hops from itself.
    """
    links, edge_count = materialize_counted(
        to_simple_graph(edges).join(targets.selectExpr("id AS src"), "src", "left_anti")
    )
    links = links.selectExpr("src", "dst", "1L AS length", "false AS is_shortcut")

    def step(state: DataFrame) -> DataFrame:
        shortcuts = state.filter("span IS NOT NULL").selectExpr(
            "id AS src", "far AS dst", "span AS length", "true AS is_shortcut"
        )
        candidate_paths = (
            join_on_endpoint(
                union_by_name([links, shortcuts]),
                "dst",
                disable_broadcast_if_large(state, edge_count),
            )
            .withColumn("hops", try_add("length", "best.hops"))
            .selectExpr(
                "src AS id",
                "IF(hops IS NULL, NULL, struct(hops, best.label)) AS best",
                "IF(is_shortcut, far, NULL) AS far",
                "IF(is_shortcut, try_add(length, span), NULL) AS span",
            )
        )
        return (
            union_by_name(
                [candidate_paths, state.selectExpr("id", "best", "best AS previous")]
            )
            .groupBy("id")
            .agg(
                expr("min(best) AS best"),
                expr("max(far) AS far"),
                expr("max(span) AS span"),
                expr("min(best) IS DISTINCT FROM min(previous) AS changed"),
            )
        )

    non_targets = (
        links.groupBy("src")
        .agg(F.min("dst"), F.min("length"))
        .toDF("id", "far", "span")
    )
    initial_state = union_by_name(
        [targets.selectExpr("id", "struct(0L AS hops, label) AS best"), non_targets]
    )
    return (
        iterate_until_converged(initial_state, step, max_steps)
        .filter("best IS NOT NULL")
        .select("id", "best.*")
    )

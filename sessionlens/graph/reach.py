"""Reachable vertex counts, estimated with HyperLogLog sketches.

All members of a strongly connected component reach the same vertices, so there is one sketch per component. Each is
merged with the sketches of downstream components until convergence. A shortcut that doubles along the longest path
covers a long chain in a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    max_by,
)

from sessionlens.graph.components import circle_members, condense, with_loners
from sessionlens.graph.edges import join_on_endpoint, to_simple_graph, vertices
from sessionlens.plans.iteration import iterate_until_converged
from sessionlens.plans.reuse import materialize
from sessionlens.plans.unions import union_by_name


def estimate_reach(
    edges: DataFrame,
    scc_members: DataFrame | None = None,
    precision: int = 12,
    max_steps: int | None = None,
) -> DataFrame:
    """Estimate the number of reachable vertices for each ``id`` with an edge to another vertex.

    ``direct`` is the exact successor count, and ``reached`` is the estimated count of all other reachable vertices.
    A sketch has at most ``2**precision`` registers; the default gives a standard error of 1.6%. ``scc_members`` is
    an optional precomputed result of ``circle_members``.
    """
    scc_members = scc_members or circle_members(edges)
    labels = materialize(with_loners(vertices(edges), scc_members))
    links = materialize(to_simple_graph(condense(edges, scc_members))).selectExpr(
        "src", "dst", "1L AS span", "false AS is_new"
    )

    def step(state: DataFrame) -> DataFrame:
        shortcuts = state.filter("length > 0").selectExpr(
            "id AS src", "far AS dst", "length AS span", "changed AS is_new"
        )
        messages = (
            join_on_endpoint(union_by_name([links, shortcuts]), "dst", state)
            .filter("changed OR is_new")
            .selectExpr("src AS id", "sketch", "span + length AS length", "far")
        )
        current_sketches = state.selectExpr(
            "id", "sketch", "length", "far", "hll_sketch_estimate(sketch) AS previous"
        )
        return (
            union_by_name([messages, current_sketches])
            .groupBy("id")
            .agg(
                hll_union_agg("sketch").alias("sketch"),
                F.max("length").alias("length"),
                max_by("far", "length").alias("far"),
                F.max("previous").alias("previous"),
            )
            .withColumn("changed", hll_sketch_estimate("sketch") != col("previous"))
        )

    member_sketches = labels.groupBy("component").agg(
        hll_sketch_agg("id", precision).alias("sketch")
    )
    initial_state = member_sketches.selectExpr(
        "component AS id",
        "sketch",
        "0L AS length",
        "component AS far",
        "true AS changed",
    )
    sketches = iterate_until_converged(materialize(initial_state), step, max_steps)
    return (
        to_simple_graph(edges)
        .groupBy(col("src").alias("id"))
        .agg(count("*").alias("direct"))
        .join(labels, "id")
        .join(
            sketches.selectExpr(
                "id AS component", "hll_sketch_estimate(sketch) - 1 AS others"
            ),
            "component",
        )
        .select("id", "direct", greatest("direct", "others").alias("reached"))
    )

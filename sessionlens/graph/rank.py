"""Weighted PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from sessionlens.graph.edges import vertices
from sessionlens.plans.reuse import (
    materialize,
    materialize_counted,
    materialize_measured,
    release,
)


def page_rank(edges: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Return the PageRank ``score`` of every ``id`` after a fixed number of iterations. Scores sum to 1.

    A vertex distributes its score over its outgoing edges in proportion to ``weight``, ignoring self-loops and
    non-positive weights. A dangling vertex distributes it uniformly over all vertices. The dangling and teleport terms
    are the same for every vertex, so they are kept as one scalar and each iteration materializes only edge contributions.
    """
    all_vertices, vertex_count = materialize_counted(vertices(edges))
    valid_edges = edges.filter("weight > 0 AND src <> dst")
    out_weights = materialize(
        valid_edges.groupBy("src").agg(F.sum("weight").alias("total"))
    )
    transitions = materialize(
        valid_edges.groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
        .join(out_weights, "src")
        .selectExpr("src AS id", "dst", "weight / total AS share")
    )

    def compute_score(total_contribution: float) -> Column:
        base_score = (1 - damping * total_contribution) / max(vertex_count, 1)
        return expr(f"{base_score!r}D + {damping!r}D * coalesce(received, 0)")

    contributions = all_vertices.limit(0).withColumn("received", lit(0.0))
    mass = 0.0
    for _ in range(steps):
        next_contributions = (
            transitions.join(contributions, "id", "left")
            .groupBy("dst")
            .agg(F.sum(col("share") * compute_score(mass)))
        )
        previous_contributions = contributions
        contributions, metrics = materialize_measured(
            next_contributions.toDF("id", "received"), mass=F.sum("received")
        )
        release(previous_contributions)
        mass = metrics["mass"] or 0.0
    return all_vertices.join(contributions, "id", "left").select(
        "id", compute_score(mass).alias("score")
    )

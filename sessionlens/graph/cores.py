"""The k-core of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sessionlens.graph.edges import symmetrize, join_on_endpoint
from sessionlens.plans.iteration import iterate_until_converged
from sessionlens.plans.reuse import materialize
from sessionlens.plans.unions import union_by_name


def k_core(edges: DataFrame, k: int, max_steps: int | None = None) -> DataFrame:
    """Return the maximal subgraph with all degrees >= ``k``, as ``id``, ``core_neighbours`` and ``all_neighbours``.

    Each iteration removes vertices with degree below ``k`` and decrements their neighbours' degrees. The edge
    table is materialized once; only the shrinking vertex table is rewritten.
    """
    undirected_edges = materialize(symmetrize(edges))

    def flag_for_removal(df: DataFrame) -> DataFrame:
        return df.withColumn("changed", col("core_neighbours") < k)

    def prune_vertices(state: DataFrame) -> DataFrame:
        decrements = join_on_endpoint(
            undirected_edges, "src", state.filter("changed")
        ).selectExpr("dst AS id", "-1 AS core_neighbours")
        return flag_for_removal(
            union_by_name([state.filter("NOT changed"), decrements])
            .groupBy("id")
            .agg(
                F.sum("core_neighbours").alias("core_neighbours"),
                F.max("all_neighbours").alias("all_neighbours"),
            )
            .filter("all_neighbours IS NOT NULL")
        )

    degrees = undirected_edges.groupBy("src").count().select("src", "count", "count")
    initial_state = flag_for_removal(
        degrees.toDF("id", "core_neighbours", "all_neighbours")
    )
    return iterate_until_converged(
        materialize(initial_state), prune_vertices, max_steps
    )

"""Connected components using large-star and small-star rounds, which never increase the edge count.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Edges always point from the higher id to
the lower. Neighbourhoods are aggregated and joined back rather than collected, so a hub can be split across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sessionlens.graph.edges import join_on_endpoint
from sessionlens.plans.iteration import iterate_until_converged
from sessionlens.plans.reuse import materialize, release


def to_stars(edges: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Return an edge from each vertex (``src``) to the minimum id in its component (``dst``), excluding self-loops."""
    links = materialize(orient_high_to_low(edges))
    stars = iterate_until_converged(links, star_round, max_steps)
    release(links)
    return stars


def orient_high_to_low(edges: DataFrame) -> DataFrame:
    """Orient each edge from the higher id to the lower, dropping self-loops and duplicates."""
    return (
        edges.filter("src <> dst")
        .selectExpr("greatest(src, dst) AS src", "least(src, dst) AS dst")
        .distinct()
    )


def star_round(links: DataFrame) -> DataFrame:
    """Run a large-star step followed by a small-star step, flagging rewired edges as ``changed``.

    Each vertex connects first its higher neighbours and then its lower neighbours to its minimum neighbour.
    """
    large_star_edges = materialize(
        join_on_endpoint(links, "dst", _lowest_neighbours(links), "left").selectExpr(
            "src", "coalesce(lowest, dst) AS dst", "lowest IS NOT NULL AS changed"
        )
    )
    return (
        join_on_endpoint(large_star_edges, "src", _lowest_neighbours(large_star_edges))
        .groupBy(expr("IF(dst = lowest, src, dst) AS src"), expr("lowest AS dst"))
        .agg(expr("bool_or(changed OR dst <> lowest) AS changed"))
    )


def _lowest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("src").agg(F.min("dst")).toDF("id", "lowest")

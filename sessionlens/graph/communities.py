"""Community detection by greedy modularity maximization (Clauset, Newman and Moore, 2004), with parallel merges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from sessionlens.graph.components import relabel_by_min_id
from sessionlens.graph.edges import symmetrize, label_endpoints, vertices
from sessionlens.plans.ordered import with_running_aggregate
from sessionlens.plans.reuse import (
    materialize,
    materialize_counted,
    materialize_measured,
    release,
)

_MOVE_SALT_BUCKETS = 1024


def find_communities(
    edges: DataFrame, max_fraction: float = 0.25, always_allowed: int = 250
) -> DataFrame:
    """Return each ``id`` with its ``community`` (lowest member id) and ``size``, ignoring direction and duplicates.

    Adjacent communities merge while modularity increases, so each community is connected. Community size is capped
    at ``max_fraction`` of the vertices or ``always_allowed``, whichever is larger. The result is deterministic for
    a given set of edges.
    """
    all_vertices, vertex_count = materialize_counted(vertices(edges))
    max_size = max(always_allowed, int(max_fraction * vertex_count))
    # A community's self-loop stores its internal edge weight and member count.
    community_edges, metrics = materialize_measured(
        symmetrize(edges)
        .selectExpr("src", "dst", "1L AS weight", "0L AS size")
        .unionByName(
            all_vertices.selectExpr(
                "id AS src", "id AS dst", "0L AS weight", "1L AS size"
            )
        ),
        link_ends=F.sum("weight"),
    )
    members = all_vertices.selectExpr("id", "id AS label")
    while vertex_count:
        moves, move_count = materialize_counted(
            _choose_moves(community_edges, metrics["link_ends"], max_size)
        )
        if not move_count:
            break
        merged_edges, largest_size = _merge_communities(community_edges, moves)
        if largest_size > max_size:
            release(merged_edges)
            moves = materialize(_cap_moves_by_size(moves, max_size))
            merged_edges, _ = _merge_communities(community_edges, moves)
        release(community_edges)
        community_edges = merged_edges
        members = members.join(
            moves.selectExpr("id AS label", "target"), "label", "left"
        ).selectExpr("id", "coalesce(target, label) AS label")
    return relabel_by_min_id(members).toDF("id", "community", "size")


def _choose_moves(edges: DataFrame, total_degree: int, max_size: int) -> DataFrame:
    """Pick each community's higher-volume neighbour with the best modularity gain. Merge targets do not move."""
    stats = edges.groupBy(col("src").alias("id")).agg(
        expr("struct(sum(weight) AS volume, sum(size) AS size) AS stats")
    )
    candidate_moves = (
        label_endpoints(edges, stats, "stats")
        .filter(
            "array(src_stats.volume, xxhash64(src)) < array(dst_stats.volume, xxhash64(dst))"
        )
        .withColumn(
            "gain",
            expr(
                f"weight - src_stats.volume / {max(total_degree, 1)} * dst_stats.volume"
            ),
        )
        .filter(f"gain > 0 AND src_stats.size + dst_stats.size <= {max_size}")
        .groupBy(col("src").alias("id"), col("src_stats.size").alias("size"))
        .agg(
            expr(
                "max(struct(gain, xxhash64(src, dst), dst AS target, dst_stats.size AS target_size)) AS best"
            )
        )
        .select("id", "size", "best.target", "best.target_size")
    )
    return candidate_moves.join(
        candidate_moves.selectExpr("target AS id").distinct(), "id", "left_anti"
    )


def _cap_moves_by_size(moves: DataFrame, max_size: int) -> DataFrame:
    """Keep each target's moves, in a deterministic order, while its cumulative size stays within ``max_size``."""
    salt = pmod(xxhash64("id"), lit(_MOVE_SALT_BUCKETS))
    with_totals = with_running_aggregate(
        moves, "admitted", F.sum, col("size"), keys=["target"], order=["id"], block=salt
    )
    return with_totals.filter(col("target_size") + col("admitted") <= max_size)


def _merge_communities(edges: DataFrame, moves: DataFrame) -> tuple[DataFrame, int]:
    """Apply the moves and return the edges between the merged communities and the largest community size."""
    merged_edges, metrics = materialize_measured(
        label_endpoints(edges, moves, "target", "left")
        .groupBy(
            expr("coalesce(src_target, src) AS src"),
            expr("coalesce(dst_target, dst) AS dst"),
        )
        .agg(F.sum("weight").alias("weight"), F.sum("size").alias("size")),
        largest=F.max("size"),
    )
    return merged_edges, metrics["largest"]

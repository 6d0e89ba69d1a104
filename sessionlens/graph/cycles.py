"""Enumeration of directed cycles with two, three or four vertices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, least

from sessionlens.graph.edges import degrees, label_endpoints
from sessionlens.plans.reuse import materialize
from sessionlens.plans.unions import union_by_name


def short_cycles(links: DataFrame) -> DataFrame:
    """Return one row per cycle, with its ``vertices`` in order from the lowest id and its minimum edge ``weight``.

    ``links`` must be a simple graph. Vertices are ranked by degree. Each cycle is found from its highest-ranked
    vertex, ``top``, using only paths through lower-ranked vertices. This avoids the cross product of a hub's incoming
    and outgoing edges (Chiba and Nishizeki, "Arboricity and Subgraph Listing Algorithms", 1985).
    """
    links = materialize(links)
    ranks = materialize(
        degrees(links).filter("passable").selectExpr("id", "struct(degree, id) AS rank")
    )
    ranked_edges = materialize(label_endpoints(links, ranks, "rank"))
    reversed_edges = ranked_edges.selectExpr(
        "dst AS src",
        "src AS dst",
        "weight",
        "dst_rank AS src_rank",
        "src_rank AS dst_rank",
    )

    forward_one_hop = _one_hop_paths(ranked_edges)
    reverse_one_hop = _one_hop_paths(reversed_edges).withColumnRenamed(
        "weight", "back_weight"
    )
    forward_two_hop = _two_hop_paths(ranked_edges)
    reverse_two_hop = _two_hop_paths(reversed_edges).withColumnsRenamed(
        {"via": "back_via", "weight": "back_weight"}
    )

    def join_paths(
        forward_paths: DataFrame, reverse_paths: DataFrame, *vertex_columns: str
    ) -> DataFrame:
        weight = least("weight", "back_weight")
        return forward_paths.join(reverse_paths, ["top", "far"]).select(
            array(*vertex_columns).alias("path"), weight.alias("weight")
        )

    cycles = union_by_name(
        [
            join_paths(forward_one_hop, reverse_one_hop, "top", "far"),
            join_paths(forward_two_hop, reverse_one_hop, "top", "via", "far"),
            join_paths(
                forward_two_hop, reverse_two_hop, "top", "via", "far", "back_via"
            ).filter("path[1] <> path[3]"),
        ]
    )
    rotated_path_sql = "slice(concat(path, path), CAST(array_position(path, array_min(path)) AS INT), size(path))"
    return cycles.selectExpr(f"{rotated_path_sql} AS vertices", "weight")


def _one_hop_paths(ranked_edges: DataFrame) -> DataFrame:
    return ranked_edges.filter("dst_rank < src_rank").selectExpr(
        "src AS top", "dst AS far", "weight", "src_rank AS top_rank"
    )


def _two_hop_paths(ranked_edges: DataFrame) -> DataFrame:
    second_hops = ranked_edges.selectExpr(
        "src AS far", "dst", "dst_rank", "weight AS onward_weight"
    )
    return (
        _one_hop_paths(ranked_edges)
        .join(second_hops, "far")
        .filter("dst_rank < top_rank")
        .selectExpr(
            "top", "far AS via", "dst AS far", "least(weight, onward_weight) AS weight"
        )
    )

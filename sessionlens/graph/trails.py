"""Euler trails through many independent multigraphs of any size.

Based on Atallah and Vishkin, "Finding Euler Tours in Parallel", 1984. Arbitrarily pairing each vertex's incoming and
outgoing edges decomposes a group into linked lists: paths and cycles. Lists that share a vertex are spliced there until
one remains. Resolved groups are excluded from later iterations, as are edges whose rank in their list is known.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from sessionlens.plans.matching import join_group_aggregates
from sessionlens.plans.ordered import with_running_aggregate
from sessionlens.plans.reuse import (
    materialize,
    materialize_measured,
    release,
    tracking_tables,
)
from sessionlens.plans.unions import union_by_name

JUMPS_PER_STEP = 4


def order_trails(edges: DataFrame) -> DataFrame:
    """Order each group's edges (``group``, ``src``, ``dst``, ``payload``) into an Euler trail.

    Returns ``group``, ``payload`` and a 1-based ``position`` such that each edge starts where the previous one ends.
    All positions are null in a group with no Euler trail. No group is ever collected into a single task.
    """
    edges_with_ids = materialize(edges.withColumn("id", monotonically_increasing_id()))
    linked_edges = _assign_predecessors(edges_with_ids)
    results = []
    while True:
        with tracking_tables() as temp_tables:
            classified_edges = _classify_groups(_rank_lists(materialize(linked_edges)))
        classified_edges, counts = materialize_measured(
            classified_edges, tangled=count_if("is_tangled")
        )
        release(edges_with_ids, *temp_tables)
        results.append(classified_edges.filter("NOT is_tangled AND id >= 0"))
        if not counts["tangled"]:
            return union_by_name(results).selectExpr(
                "group", "payload", "IF(is_whole, place.depth + 1, NULL) AS position"
            )
        linked_edges = _splice(classified_edges.filter("is_tangled"))


def _assign_predecessors(edges: DataFrame) -> DataFrame:
    """Set ``previous`` on each vertex's n-th outgoing edge to its n-th incoming edge, if there is one.

    Each path ends in a sentinel edge with a negative id, so that cycles can also be spliced in at its last vertex.
    """
    endpoints = edges.selectExpr(
        "group",
        "id",
        "stack(2, false, src, payload, true, dst, NULL) AS (entering, src, payload)",
    )
    # The high bits of an id identify the partition that generated it, so they define task-sized blocks.
    keys = ["group", "src", "entering"]
    block = shiftright("id", 33)
    return (
        with_running_aggregate(
            endpoints, "turn", F.sum, lit(1), keys=keys, order=["id"], block=block
        )
        .groupBy("group", "src", "turn")
        .agg(
            expr("max(id) FILTER (WHERE NOT entering) AS id"),
            expr("max(id) FILTER (WHERE entering) AS previous"),
            expr("any_value(payload, true) AS payload"),
        )
        .selectExpr(
            "group",
            "src",
            "coalesce(id, ~previous) AS id",
            "payload",
            "previous",
            "true AS is_rewired",
        )
    )


def _rank_lists(linked_edges: DataFrame) -> DataFrame:
    """Rank the lists by pointer jumping, adding a ``place`` struct with each edge's ``list`` and ``depth`` from the head.

    A path's head is its first edge, and a cycle's head is the edge with the lowest hash. A cycle is fully traversed
    when the same head is seen twice. XXH64 maps ids one-to-one, so lists get unique ids in pseudorandom order.
    """
    jump_sql = """IF(place.target IS NULL, place, struct(
        least(place.list, behind.list) AS list,
        IF(behind.list < place.list, place.span + behind.depth, place.depth) AS depth,
        place.span + behind.span AS span,
        IF(behind.list = place.list, NULL, behind.target) AS target))"""
    initial_list_sql = (
        "struct(previous IS NOT NULL AS is_loop, xxhash64(id) AS head) AS list"
    )
    state = linked_edges.withColumn(
        "place",
        expr(
            f"struct({initial_list_sql}, 0L AS depth, 1L AS span, previous AS target)"
        ),
    )
    is_active = col("place.target").isNotNull()
    results = [state]
    while True:
        active_edges = state.filter(is_active)
        rank_lookup = state.selectExpr("id AS target", "place AS behind")
        # Keep only the resolved edges that active edges still point to, and only their id and place columns.
        resolved_targets = state.filter(~is_active).join(
            active_edges.selectExpr("place.target AS id"), "id", "left_semi"
        )
        for _ in range(JUMPS_PER_STEP):
            # Newly resolved edges join on their own id to avoid skew from null join keys.
            active_edges = active_edges.join(
                rank_lookup, expr("coalesce(place.target, id) = target")
            )
            active_edges = active_edges.selectExpr(
                *linked_edges.columns, f"{jump_sql} AS place"
            )
        state, counts = materialize_measured(
            union_by_name([active_edges, resolved_targets.select("id", "place")]),
            left=count_if(is_active),
        )
        results.append(state.filter("is_rewired IS NOT NULL"))
        if not counts["left"]:
            return union_by_name(results).filter(~is_active)


def _classify_groups(ranked_edges: DataFrame) -> DataFrame:
    """Flag groups that form a single list (``is_whole``) and groups that need more splicing (``is_tangled``).

    A group with several lists has no Euler trail if two or more are paths, or if the last splice merged nothing.
    """
    is_single_list = F.min("place.list.head") == F.max("place.list.head")
    needs_splice = (
        ~is_single_list & (count_if(isnull("previous")) < 2) & bool_or("is_rewired")
    )
    return join_group_aggregates(
        ranked_edges, ["group"], is_whole=is_single_list, is_tangled=needs_splice
    )


def _splice(ranked_edges: DataFrame) -> DataFrame:
    """Merge each list that shares a vertex with a lower-id list into that list, at one of the shared vertices.

    At that vertex, the ``previous`` pointers are rotated among the target list (``host``) and the lists merging into
    it (``guest``). Lists only merge into lists with lower ids, so no merge undoes another.
    """
    edge_struct = struct("place.list", "id", "previous")
    splice_points = materialize(
        join_group_aggregates(ranked_edges, ["group", "src"], host=F.min(edge_struct))
        .filter("place.list > host.list")
        .groupBy("place.list")
        .agg(F.min(struct("id", "previous", "host")).alias("guest"))
        .select("guest.*")
    )
    # The target edge appears twice: first to supply its predecessor, and last to take that of the last merged list.
    rotation_sql = f"stack(3, {-(2**63)}, NULL, host.previous, id, id, previous, {2**63 - 1}, host.id, NULL)"
    rotation_rows = splice_points.selectExpr(
        "host.id AS host", f"{rotation_sql} AS (turn, id, given)"
    ).distinct()
    window_options = {
        "keys": ["host"],
        "order": ["turn"],
        "block": shiftright("turn", 33),
        "inclusive": False,
    }
    new_predecessors = with_running_aggregate(
        rotation_rows, "taken", F.max, struct("turn", "given"), **window_options
    ).select("id", "taken")
    return ranked_edges.join(new_predecessors, "id", "left").selectExpr(
        "group",
        "src",
        "id",
        "payload",
        "IF(taken IS NULL, previous, taken.given) AS previous",
        "taken IS NOT NULL AS is_rewired",
    )

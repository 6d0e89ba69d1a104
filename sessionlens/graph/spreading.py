"""Forward and backward minimum-label propagation, used to split graphs that are too interconnected to contract.

Vertices are first renumbered, high-degree vertices first and otherwise in hash order. The original ids are often
assigned sequentially along a chain, which is the worst case for convergence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright, xxhash64

from sessionlens.graph.edges import (
    degrees,
    join_on_endpoint,
    disable_broadcast_if_large,
    label_endpoints,
)
from sessionlens.graph.stored_links import StoredLinks
from sessionlens.plans.iteration import iterate_until_converged
from sessionlens.plans.reuse import (
    materialize,
    materialize_counted,
    release,
    tracking_tables,
)
from sessionlens.plans.unions import union_by_name

HOPS_PER_STEP = 4


def lowest_both_ways(links: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Return each ``id`` with a ``mark``: the minimum vertex number upstream (``up``) and downstream (``down``).

    Both minimums include the vertex itself. Members of a strongly connected component share a mark, and the vertices
    sharing a mark with ``up = down`` form exactly one such component. The result is materialized.
    """
    number_sql = "monotonically_increasing_id() - shiftleft(floor(2 * log2(1 + passages)), 54) AS number"
    with tracking_tables() as temp_tables:
        id_mapping = materialize(
            degrees(links)
            .sortWithinPartitions(xxhash64("id"))
            .selectExpr("id", number_sql)
        )
        renumbered_edges = label_endpoints(links, id_mapping, "number").selectExpr(
            "src_number AS src", "dst_number AS dst"
        )
        # Add self-loops so that each vertex retains the labels it has received between hops.
        edges_with_loops, edge_count = materialize_counted(
            renumbered_edges.union(id_mapping.select("number", "number"))
        )
        # Run both directions in the same iterations: the graph uses even ids and its reverse uses odd ids.
        combined_edges = edges_with_loops.selectExpr(
            "stack(2, 2 * src, 2 * dst, 2 * dst + 1, 2 * src + 1) AS (src, dst)"
        )
        all_vertices = id_mapping.selectExpr(
            "explode(array(2 * number, 2 * number + 1)) AS id"
        )
        labels = _propagate_min_label(
            StoredLinks(combined_edges, 2 * edge_count), all_vertices, max_steps
        )
    upstream_sql, downstream_sql = (
        f"max(shiftright(label, 1)) FILTER (WHERE id & 1 = {parity})"
        for parity in (0, 1)
    )
    label_pairs = labels.groupBy(shiftright("id", 1)).agg(
        expr(f"struct({upstream_sql} AS up, {downstream_sql} AS down)")
    )
    label_pairs = materialize(
        label_pairs.toDF("number", "mark")
        .join(id_mapping, "number")
        .select("id", "mark")
    )
    release(*temp_tables)
    return label_pairs


def _propagate_min_label(
    links: StoredLinks, vertices: DataFrame, max_steps: int | None
) -> DataFrame:
    """Return each ``id`` with the minimum vertex id that can reach it, as ``label``.

    Only updates are sent. Each first takes a shortcut to every vertex that has ever had the sender as its label, and
    then propagates ``HOPS_PER_STEP`` hops. The shortcuts grow with each step, so a label crosses a long, narrow graph
    in a logarithmic number of steps, regardless of where it starts.

    The state has one row per vertex, plus a history row with a null ``label`` for each label a vertex has replaced.
    """

    def step(state: DataFrame) -> DataFrame:
        current_labels = state.filter("label IS NOT NULL")
        label_history = state.selectExpr(
            "explode(array(label, former)) AS worn", "id AS wearer", "changed AS is_new"
        )
        senders = disable_broadcast_if_large(
            current_labels.select("id", "label", "changed"), links.count
        )
        shortcut_messages = join_on_endpoint(label_history, "worn", senders).filter(
            "changed OR is_new"
        )
        messages = (
            current_labels.filter("changed")
            .select("id", "label")
            .union(shortcut_messages.select("wearer", "label"))
        )
        for _ in range(HOPS_PER_STEP):
            messages = links.send(
                messages.groupBy("id").agg(F.min("label").alias("label"))
            )
        updated_labels = (
            union_by_name(
                [messages, current_labels.selectExpr("id", "label", "label AS former")]
            )
            .groupBy("id")
            .agg(
                expr("min(label) AS label"),
                expr("min(label) < min(former) AS changed"),
                expr("IF(min(label) < min(former), min(former), NULL) AS former"),
            )
        )
        return union_by_name(
            [updated_labels, state.filter("former <> id").select("id", "former")]
        )

    initial_state = vertices.selectExpr(
        "id", "id AS label", "true AS changed", "id AS former"
    )
    return (
        iterate_until_converged(initial_state, step, max_steps)
        .filter("label IS NOT NULL")
        .select("id", "label")
    )

"""Directed graph contraction that preserves strong connectivity.

A vertex with no incoming or no outgoing edges lies on no cycle and is dropped. Any other vertex may have a parent: a
bidirectional neighbour, otherwise its only predecessor, otherwise its only successor. Its edges are rewired to a nearby
ancestor, its ``host``. This merges bidirectional pairs and bypasses vertices with an in-degree or out-degree of 1.

Each edge records the vertices bypassed to form it, which belong to their host's component if and only if the edge
does. This is enough to expand the components of the contracted graph into those of the original.

Graphs are stored as vertex pairs: the ids ``one`` < ``other``, and a ``ways`` bitmask of the directions with an edge.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    count_if,
    expr,
    greatest,
    isnull,
    least,
)

from sessionlens.graph.edges import join_on_endpoint, disable_broadcast_if_large
from sessionlens.plans.reuse import materialize_counted, materialize_measured, release

FORWARD, BACKWARD, MUTUAL = 1, 2, 3

_REVERSED_DIRECTION_SQL = f"IF(ways = {MUTUAL}, ways, {MUTUAL} - ways)"
_ANCESTOR_DEPTH = 4


class Contraction(NamedTuple):
    """Remaining ``pairs`` and their ``count``. A ``bypassed`` id is in its ``host``'s component if a ``witness`` is."""

    pairs: DataFrame
    count: int
    bypassed: DataFrame


def to_pairs(edges: DataFrame) -> DataFrame:
    """Convert edges to distinct vertex pairs with a direction bitmask, dropping self-loops."""
    endpoints = [
        least("src", "dst").alias("one"),
        greatest("src", "dst").alias("other"),
    ]
    return (
        edges.filter("src <> dst")
        .groupBy(*endpoints)
        .agg(expr(f"bit_or(IF(src < dst, {FORWARD}, {BACKWARD})) AS ways"))
    )


def to_links(pairs: DataFrame) -> DataFrame:
    """Convert pairs to directed edges, with one ``src``/``dst`` row per direction present."""
    stack_sql = f"stack(2, one, other, ways & {FORWARD}, other, one, ways & {BACKWARD}) AS (src, dst, way)"
    return pairs.selectExpr(stack_sql).filter("way > 0").drop("way")


def contract(pairs: DataFrame, pair_count: int | None = None) -> Contraction:
    """Run and materialize one contraction round. It roughly halves long paths and cycles and removes most short ones."""
    hosts, vertex_count = materialize_counted(
        _assign_hosts(_choose_parents(pairs), pair_count)
    )
    if not vertex_count:
        return Contraction(
            pairs.limit(0), 0, hosts.selectExpr("id", "host", "host AS witness")
        )
    pairs_with_hosts = pairs
    for endpoint in ("one", "other"):
        endpoint_hosts = hosts.toDF(
            "id", f"{endpoint}_host", f"{endpoint}_next", f"{endpoint}_trail"
        )
        pairs_with_hosts = join_on_endpoint(
            pairs_with_hosts,
            endpoint,
            disable_broadcast_if_large(endpoint_hosts, pair_count),
        )

    def build_bypassed_sql(endpoint: str, opposite: str) -> str:
        return f"transform({endpoint}_trail, id -> struct({endpoint}_host AS one, {opposite}_host AS other, id AS id))"

    pair_sql = "struct(least(one_host, other_host) AS one, greatest(one_host, other_host) AS other, NULL AS id)"
    contracted, metrics = materialize_measured(
        # Drop the one-way edge along which a vertex was bypassed, since the contraction consumes it.
        pairs_with_hosts.filter(
            f"ways = {MUTUAL} OR (one_next <> other AND other_next <> one)"
        )
        .selectExpr(
            f"inline(concat(array({pair_sql}), {build_bypassed_sql('one', 'other')}, {build_bypassed_sql('other', 'one')}))",
            f"IF(one_host < other_host, ways, {_REVERSED_DIRECTION_SQL}) AS ways",
        )
        .filter("one <> other OR id IS NOT NULL")
        .groupBy("one", "other", "id")
        .agg(bit_or("ways").alias("ways")),
        pairs=count_if(isnull("id")),
    )
    release(hosts)
    bypassed = contracted.filter("id IS NOT NULL").selectExpr(
        "id", "one AS host", "other AS witness"
    )
    return Contraction(
        contracted.filter("id IS NULL").drop("id"), metrics["pairs"], bypassed
    )


def expand(
    bypassed: DataFrame, labels: DataFrame | None, pair_count: int | None = None
) -> DataFrame:
    """Return the ``id`` and component ``label`` of each bypassed vertex that belongs to its host's component.

    A label is the id of a vertex in the component. Vertices missing from ``labels`` use their own id. ``pair_count``
    is the number of pairs at the start of the round.
    """
    if labels is None:
        return bypassed.filter("host = witness").selectExpr("id", "host AS label")
    labels = disable_broadcast_if_large(labels, pair_count)
    for endpoint in ("host", "witness"):
        bypassed = (
            join_on_endpoint(bypassed, endpoint, labels, "left")
            .withColumn(endpoint, coalesce("label", endpoint))
            .drop("label")
        )
    return expand(bypassed, None).distinct()


def _choose_parents(pairs: DataFrame) -> DataFrame:
    """Choose a ``parent`` for each ``id`` with both incoming and outgoing edges, defaulting to the vertex itself."""

    def build_single_neighbour_sql(direction: int) -> str:
        min_sql, max_sql = (
            f"{agg_func}(IF(ways = {direction}, neighbour, NULL))"
            for agg_func in ("min", "max")
        )
        return f"WHEN {min_sql} = {max_sql} THEN {min_sql}"

    parent_sql = f"""CASE
        WHEN bit_or(ways) <> {MUTUAL} THEN NULL
        WHEN max(ways) = {MUTUAL} THEN least(id, min(IF(ways = {MUTUAL}, neighbour, NULL)))
        {build_single_neighbour_sql(BACKWARD)} {build_single_neighbour_sql(FORWARD)} ELSE id END"""
    adjacency = pairs.selectExpr(
        f"stack(2, one, other, ways, other, one, {_REVERSED_DIRECTION_SQL}) AS (id, neighbour, ways)"
    )
    return (
        adjacency.groupBy("id")
        .agg(expr(parent_sql).alias("parent"))
        .filter("id IS NOT NULL AND parent IS NOT NULL")
    )


def _assign_hosts(parents: DataFrame, pair_count: int | None) -> DataFrame:
    """Return each ``id`` with its ``host``, the path to that host (``trail``) and the ``next`` vertex on the path.

    A host must be a root, a vertex that is not itself contracted. A vertex is a root if it is its own parent, or if
    its parent has the lowest hash among the vertex, parent and grandparent: about one in three on a long path. Every
    descendant evaluates the same condition, so assignments agree. A vertex with no root in range is its own host.
    """
    ancestors = parents.toDF("up0", "up1")
    for depth in range(1, _ANCESTOR_DEPTH):
        ancestors = join_on_endpoint(
            ancestors,
            f"up{depth}",
            disable_broadcast_if_large(
                parents.toDF("id", f"up{depth + 1}"), pair_count
            ),
        )

    def build_is_root_sql(depth: int) -> str:
        vertex, parent, grandparent = (f"up{depth + offset}" for offset in range(3))
        if depth + 2 > _ANCESTOR_DEPTH:
            return f"{vertex} = {parent}"
        return f"{vertex} = {parent} OR xxhash64({parent}) < least(xxhash64({vertex}), xxhash64({grandparent}))"

    host_depth_sql = f"CASE {' '.join(f'WHEN {build_is_root_sql(depth)} THEN {depth}' for depth in range(_ANCESTOR_DEPTH))} ELSE 0 END"
    return ancestors.selectExpr(
        "array(*) AS line", f"{host_depth_sql} AS steps"
    ).selectExpr(
        "line[0] AS id",
        "line[steps] AS host",
        "line[least(steps, 1)] AS next",
        "slice(line, 1, steps) AS trail",
    )

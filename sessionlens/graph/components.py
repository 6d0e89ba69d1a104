"""Strongly connected components (SCCs) and weakly connected components, each labelled by its lowest vertex id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, least, lit

from sessionlens.graph.contraction import contract, expand, to_links, to_pairs
from sessionlens.graph.edges import join_on_endpoint, label_endpoints, vertices
from sessionlens.graph.spreading import lowest_both_ways
from sessionlens.graph.stars import to_stars
from sessionlens.plans.iteration import NotConvergedError
from sessionlens.plans.reuse import (
    materialize,
    materialize_counted,
    release,
    tracking_tables,
)
from sessionlens.plans.unions import union_by_name

# Run label propagation when a contraction round retains more than this fraction of the edges.
STALLED_SHARE = 0.8


def circle_members(edges: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Return the ``id``, ``component`` and ``size`` of vertices in non-singleton SCCs. The result is materialized.

    The graph is contracted iteratively. When contraction stalls, a label propagation pass removes the components it
    can resolve and the edges between subgraphs that share no component, then contraction resumes. Once no edges
    remain, the rounds are expanded in reverse order to assign the bypassed vertices to components.

    ``max_steps`` limits both the rounds and the steps per pass; reaching it raises ``NotConvergedError``.
    """
    with tracking_tables() as temp_tables:
        pairs, pair_count = materialize_counted(to_pairs(edges))
        rounds, label_dfs = [], []
        while pair_count:
            if len(rounds) == max_steps:
                raise NotConvergedError(
                    f"{pair_count} links were left after {max_steps} rounds."
                )
            previous_count, (pairs, pair_count, bypassed) = pair_count, contract(
                pairs, pair_count
            )
            rounds.append((bypassed, previous_count))
            if pair_count > STALLED_SHARE * previous_count:
                labels, unresolved_edges = _split_components(to_links(pairs), max_steps)
                label_dfs.append(labels)
                pairs, pair_count = materialize_counted(to_pairs(unresolved_edges))
        for bypassed, previous_count in reversed(rounds):
            label_dfs.append(
                materialize(expand(bypassed, union_by_name(label_dfs), previous_count))
                if label_dfs
                else expand(bypassed, None)
            )
    members = materialize(
        _label_groups(
            union_by_name(
                label_dfs or [pairs.selectExpr("one AS id", "other AS label")]
            )
        )
    )
    release(*temp_tables)
    return members


def strong_components(edges: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Return the ``id``, strongly connected ``component`` and component ``size`` of every vertex."""
    return with_loners(vertices(edges), circle_members(edges, max_steps))


def non_singleton_members(edges: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Return the ``id``, ``component`` and ``size`` of vertices in non-singleton weakly connected components."""
    return _label_groups(to_stars(edges, max_steps).toDF("id", "label"))


def weak_components(edges: DataFrame, max_steps: int | None = None) -> DataFrame:
    """Return the ``id``, weakly connected ``component`` and component ``size`` of every vertex."""
    return with_loners(vertices(edges), non_singleton_members(edges, max_steps))


def with_loners(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``component`` and ``size`` by ``id``. Ids missing from ``members`` become singleton components."""
    singleton_defaults = {
        "component": coalesce("component", "id"),
        "size": coalesce("size", lit(1)),
    }
    return rows.join(members, "id", "left").withColumns(singleton_defaults)


def label_components(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``src_component`` and ``dst_component``. Only ``members`` is joined; other endpoints use their own id."""
    component_cols = {
        f"{endpoint}_component": coalesce(f"{endpoint}_component", endpoint)
        for endpoint in ("src", "dst")
    }
    return label_endpoints(edges, members, "component", "left").withColumns(
        component_cols
    )


def condense(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Return the edges between different components, with each endpoint replaced by its component."""
    labelled_edges = label_components(edges.select("src", "dst"), members)
    return labelled_edges.selectExpr(
        "src_component AS src", "dst_component AS dst"
    ).filter("src <> dst")


def relabel_by_min_id(members: DataFrame) -> DataFrame:
    """Replace each vertex's arbitrary ``label`` with its group's lowest id (``component``) and ``size``."""
    members = materialize(members)
    components = members.groupBy("label").agg(
        F.min("id").alias("component"), count("*").alias("size")
    )
    return members.join(materialize(components), "label").select(
        "id", "component", "size"
    )


def _split_components(
    links: DataFrame, max_steps: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return labels for non-root vertices of the SCCs resolved in one pass, and edges that may lie in other SCCs."""
    min_labels = lowest_both_ways(links, max_steps)
    resolved = relabel_by_min_id(
        min_labels.filter("mark.up = mark.down").selectExpr("id", "mark.up AS label")
    )
    unresolved_edges = label_endpoints(
        links, min_labels.filter("mark.up <> mark.down"), "mark"
    ).filter("src_mark = dst_mark")
    return (
        materialize(
            resolved.filter("id <> component").selectExpr("id", "component AS label")
        ),
        unresolved_edges,
    )


def _label_groups(non_roots: DataFrame) -> DataFrame:
    """Return ``component`` and ``size`` for roots and non-roots, given each non-root ``id`` and its root ``label``."""
    roots = non_roots.groupBy("label").agg(least("label", F.min("id")), count("*") + 1)
    roots = roots.toDF("id", "component", "size")
    return roots.unionByName(join_on_endpoint(non_roots, "label", roots).drop("label"))

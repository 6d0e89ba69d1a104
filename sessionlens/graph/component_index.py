"""A persistent index of strongly connected components, updated incrementally as the graph changes.

Inserted edges can only merge components, so the search runs on the condensed graph, where each known component is one
vertex. A deleted edge can only split its own component, so only that component is expanded first. Unless an inserted
edge connects two components, the search is therefore limited to the components that lost an internal edge.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit

from sessionlens.graph.components import circle_members, condense, label_components
from sessionlens.graph.edges import join_on_endpoint, label_endpoints, to_simple_graph
from sessionlens.plans.matching import join_group_aggregates
from sessionlens.plans.reuse import (
    materialize,
    materialize_counted,
    materialize_measured,
    release,
    tracking_tables,
)
from sessionlens.plans.unions import union_by_name
from sessionlens.sources.versioned import VersionedTable

_LINK = ["src", "dst"]
# Edges and labels share a table so they update atomically. A label row has the vertex in ``src`` and a null ``dst``.
_ROW = {
    "src": "bigint",
    "dst": "bigint",
    "is_present": "boolean",
    "component": "bigint",
}
_LINKS, _LABELS = range(2)


class ComponentIndex:
    """A graph's edges and component labels, persisted in ``folder``.

    Updates are atomic and idempotent, and write only the edges and labels that change.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(
            spark, folder, _ROW, _LINK, part=f"IF(dst IS NULL, {_LABELS}, {_LINKS})"
        )

    def links(self) -> DataFrame:
        return self.table.read([_LINKS]).filter("is_present").select(*_LINK)

    def members(self) -> DataFrame:
        """Return the indexed components, equivalent to running ``circle_members`` on the stored edges."""
        return join_group_aggregates(self._labels(), ["component"], size=count("*"))

    def add(self, edges: DataFrame) -> int:
        """Insert edges and return the number of distinct edges added."""
        return self._apply(
            _diff_links(to_simple_graph(edges), self.links(), is_present=True)
        )

    def remove(self, edges: DataFrame) -> int:
        """Delete edges and return the number of stored edges removed."""
        return self._apply(
            self.links()
            .join(to_simple_graph(edges), _LINK, "left_semi")
            .withColumn("is_present", lit(False))
        )

    def refresh(self, edges: DataFrame) -> int:
        """Sync the index to exactly these edges and return the number of edges inserted or deleted."""
        incoming = to_simple_graph(edges)
        stored = self.links()
        return self._apply(
            _diff_links(incoming, stored, is_present=True).union(
                _diff_links(stored, incoming, is_present=False)
            )
        )

    def _labels(self) -> DataFrame:
        return (
            self.table.read([_LABELS])
            .filter("component IS NOT NULL")
            .selectExpr("src AS id", "component")
        )

    def _apply(self, changes: DataFrame) -> int:
        with tracking_tables() as temp_tables:
            changes, change_count = materialize_counted(changes)
            if change_count:
                self.table.upsert(
                    union_by_name([changes, self._relabelled(changes)]),
                    self.table.latest_number() + 1,
                )
        release(*temp_tables)
        return change_count

    def _relabelled(self, changes: DataFrame) -> DataFrame:
        """Return the vertices (``src``) whose ``component`` changes. Vertices that become singletons get null."""
        old_labels = materialize(self._labels())
        # Only an insertion between two components or a deletion within one can change a label.
        relevant_changes = label_components(changes, old_labels).filter(
            "is_present = (src_component <> dst_component)"
        )
        relevant_changes, counts = materialize_measured(
            relevant_changes, links=count("*"), bridges=count_if("is_present")
        )
        if not counts["links"]:
            return old_labels.toDF("src", "component").limit(0)
        dirty_components = (
            relevant_changes.filter("NOT is_present")
            .selectExpr("src_component AS component")
            .distinct()
        )
        edges = union_by_name(
            [
                self.links().join(changes, _LINK, "left_anti"),
                changes.filter("is_present"),
            ]
        ).select(*_LINK)
        if counts["bridges"]:
            intact_labels = materialize(
                old_labels.join(dirty_components, "component", "left_anti")
            )
            edges = condense(edges, intact_labels)
        else:
            intact_labels = old_labels.limit(0)
            old_labels = materialize(
                old_labels.join(dirty_components, "component", "left_semi")
            )
            edges = (
                label_endpoints(edges, old_labels, "component")
                .filter("src_component = dst_component")
                .select(*_LINK)
            )
        # Components are labelled by their lowest id, so the lowest label in a merged component is also its lowest id.
        merged_labels = circle_members(edges).selectExpr("id", "component AS merged")
        former_labels = old_labels.withColumnRenamed("component", "former")
        return (
            union_by_name(
                [
                    join_on_endpoint(intact_labels, "component", merged_labels, "left"),
                    merged_labels,
                    former_labels,
                ]
            )
            .groupBy(col("id").alias("src"))
            .agg(
                F.min(least("merged", "component")).alias("component"),
                F.min("former").alias("former"),
            )
            .filter("component IS DISTINCT FROM former")
        )


def _diff_links(
    links: DataFrame, other_links: DataFrame, is_present: bool
) -> DataFrame:
    return links.join(other_links, _LINK, "left_anti").withColumn(
        "is_present", lit(is_present)
    )

"""Basic transformations of an edge table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr

# Maximum edge count at which iterative algorithms may use broadcast joins.
MAX_BROADCAST_LINKS = 50_000


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``id``."""
    return edges.select(explode(array("src", "dst")).alias("id")).distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``degree`` and ``passages``, the minimum of its in-degree and out-degree.

    A vertex is ``passable`` if it has both incoming and outgoing edges, as every vertex on a cycle does.
    """
    return (
        edges.selectExpr("posexplode(array(src, dst)) AS (entering, id)")
        .groupBy("id")
        .agg(
            expr("count(*) AS degree"),
            expr("least(sum(entering), sum(1 - entering)) AS passages"),
        )
        .withColumn("passable", col("passages") > 0)
    )


def to_simple_graph(edges: DataFrame) -> DataFrame:
    """Return the distinct ``src``, ``dst`` pairs, excluding self-loops."""
    return edges.select("src", "dst").filter("src <> dst").distinct()


def symmetrize(edges: DataFrame) -> DataFrame:
    """Return the undirected simple graph, with each edge once in each direction."""
    return to_simple_graph(
        edges.selectExpr(
            "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
        )
    )


def label_endpoints(
    edges: DataFrame, labels: DataFrame, column: str, how: str = "inner"
) -> DataFrame:
    """Join a vertex column onto both endpoints of each edge, as ``src_<column>`` and ``dst_<column>``."""
    labelled_edges = edges
    for endpoint in ("src", "dst"):
        labelled_edges = join_on_endpoint(
            labelled_edges,
            endpoint,
            labels.selectExpr("id", f"{column} AS {endpoint}_{column}"),
            how,
        )
    return labelled_edges


def join_on_endpoint(
    edges: DataFrame, endpoint: str, vertex_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join vertex attributes onto the edges, matching the ``endpoint`` column to the vertex ``id``.

    Spark's skew join optimization splits a hub's edges across tasks only if both sides are shuffled just for the join.
    Applying bitwise NOT to the join key prevents it from sharing a shuffle with an upstream or downstream aggregation.
    """
    return edges.join(
        vertex_df.withColumnRenamed("id", "_vertex"),
        expr(f"~{endpoint} = ~_vertex"),
        how,
    ).drop("_vertex")


def disable_broadcast_if_large(df: DataFrame, edge_count: int | None) -> DataFrame:
    """Add a sort-merge join hint to prevent broadcasting either side, unless ``edge_count`` is known to be small.

    Spark broadcasts any table whose files are small, and ids compress well. In an iterative algorithm, that would
    send all vertices through the driver several times per iteration.
    """
    return (
        df
        if edge_count is not None and edge_count <= MAX_BROADCAST_LINKS
        else df.hint("merge")
    )

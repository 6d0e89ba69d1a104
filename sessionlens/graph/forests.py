"""Parent pointers resolved by pointer doubling: ``n`` steps cover chains of up to ``2^n`` edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from sessionlens.plans.iteration import iterate_until_converged
from sessionlens.plans.reuse import materialize


def resolve_chains(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` from each unique ``id`` until it is null or unknown.

    Returns ``id``, its root (``top``), its ``depth`` below the root, whether the root's parent is ``dangling``
    rather than null, and the node's number of ``descendants``. All but ``id`` are null if the chain reaches a cycle.
    """
    known_parents = nodes.selectExpr("id AS parent", "id AS known_parent")
    initial_state = nodes.join(known_parents, "parent", "left").selectExpr(
        "id",
        "coalesce(known_parent, id) AS top",
        "IF(known_parent IS NULL, 0L, 1L) AS depth",
        "IF(known_parent IS NULL, parent IS NOT NULL, NULL) AS dangling",
        "0L AS descendants",
    )
    final_state = iterate_until_converged(materialize(initial_state), _jump_pointers)
    is_resolved = col("dangling").isNotNull()
    return final_state.withColumns(
        {name: when(is_resolved, col(name)) for name in ("top", "depth", "descendants")}
    )


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Run one pointer-doubling step. A node is resolved once ``dangling`` is non-null.

    Before step ``k``, an unresolved node points to the ancestor exactly ``2^k`` levels up, and every node has counted
    its descendants fewer than ``2^k`` levels down. Each unresolved node adds itself and its count to that ancestor's
    count and copies the ancestor's pointer. If a step resolves no nodes, all remaining chains lead into cycles.
    """
    unresolved_nodes = state.filter("dangling IS NULL")
    ancestors = state.selectExpr("id AS top", "struct(top, depth, dangling) AS above")
    updated_nodes = unresolved_nodes.join(ancestors, "top").selectExpr(
        "id",
        "above.top",
        "depth + above.depth AS depth",
        "above.dangling",
        "descendants",
        "above.dangling IS NOT NULL AS changed",
    )
    descendant_increments = (
        unresolved_nodes.groupBy("top")
        .agg(expr("sum(descendants + 1)"))
        .toDF("id", "handed_up")
    )
    return (
        updated_nodes.unionByName(
            state.filter("dangling IS NOT NULL").withColumn("changed", lit(False))
        )
        .join(descendant_increments, "id", "left")
        .withColumn("descendants", expr("descendants + coalesce(handed_up, 0)"))
        .drop("handed_up")
    )

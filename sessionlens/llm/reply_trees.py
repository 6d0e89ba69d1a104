"""Select the highest-scoring branches of reply trees, such as forum threads or rated assistant answers.

Uses pointer jumping: each self-join doubles the ancestor distance, so a tree of depth ``d`` takes about ``log2(d)``
joins, and as many again to reconstruct the selected paths. The joins carry only ids and scores, and no step
collects a whole tree or path into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, shiftright

from sessionlens.plans.ordered import number_rows, with_running_aggregate, top_per_group
from sessionlens.plans.reuse import materialize, materialize_measured
from sessionlens.plans.unions import union_by_name

_LAST_TURN = 2**63 - 1
_BLOCK_BITS = 16


def turns_as_messages(turns: DataFrame) -> DataFrame:
    """Convert linear conversation turns to messages, using ``turn`` as ``message_id``. Null turns sort last."""
    return turns.select(
        "conv_id", coalesce("turn", lit(_LAST_TURN)).alias("message_id"), "role", "text"
    )


def chain_replies(messages: DataFrame) -> DataFrame:
    """Build linear reply trees with zero scores, where each message's parent is the one with the next lower id.

    Ids are partitioned into blocks, so a long conversation is never sorted in a single task.
    """
    chained_df = with_running_aggregate(
        messages.select("conv_id", "message_id").distinct(),
        "parent_id",
        F.max,
        col("message_id"),
        keys=["conv_id"],
        order=["message_id"],
        block=shiftright("message_id", _BLOCK_BITS),
        inclusive=False,
    )
    return chained_df.withColumn("score", lit(0.0))


def best_branches(replies: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return each conversation's top ``max_branches`` root-to-leaf paths by mean score, or all paths for ``None``.

    ``replies`` has ``conv_id``, ``message_id``, ``parent_id`` and ``score``. The result has one row per message on
    a selected path: ``conv_id``, ``branch`` (the path's 1-based rank), its ``score``, ``depth`` and ``message_id``.
    Ties are broken by longest path, then by lowest leaf id.

    A message whose parent is null or missing is a root. Messages in a cycle and their descendants have no root and
    are dropped, as are messages with a null id. Rows with duplicate ids are merged, keeping the lowest parent id and
    highest score. Null scores count as 0, null ``conv_id`` rows form one conversation, and other columns are ignored.
    """

    def build_node_sql(id_column: str) -> str:
        return f"IF({id_column} IS NULL, NULL, struct(conv_id, {id_column} AS id))"

    messages = materialize(
        replies.filter("message_id IS NOT NULL")
        .groupBy("conv_id", "message_id")
        .agg(
            F.min("parent_id").alias("parent_id"),
            F.max(col("score").cast("double")).alias("score"),
        )
        .selectExpr(
            f"{build_node_sql('message_id')} AS node",
            f"{build_node_sql('parent_id')} AS parent",
            "score",
        )
        .fillna({"score": 0.0})
    )
    # Join roots to themselves to avoid skew from null join keys.
    resolved_df = messages.join(
        messages.selectExpr("node AS found"), expr("nvl(parent, node) = found"), "left"
    )
    levels = _build_ancestor_levels(
        resolved_df.selectExpr(
            "node", "nvl2(parent, found, NULL) AS above", "1L AS length", "score"
        )
    )
    parents_df = (
        levels[0]
        .filter("above IS NOT NULL")
        .select(col("above").alias("node"))
        .distinct()
    )
    leaves_df = _union_rooted_paths(levels).join(parents_df, "node", "left_anti")
    leaves_df = leaves_df.selectExpr(
        "node", "node.conv_id", "length", "score / length AS score"
    )
    order = [desc("score"), desc("length"), "node"]
    if max_branches is None:
        ranked_df = number_rows(leaves_df, order, ["conv_id"], "branch")
    else:
        ranked_df = top_per_group(leaves_df, ["conv_id"], order, max_branches, "branch")

    # Reconstruct paths from the longest jump to the shortest; each level adds the midpoints between known nodes.
    paths_df = ranked_df.selectExpr(
        "CAST(branch AS bigint)", "score", "node", "length - 1 AS depth"
    )
    for exponent, level_df in reversed(list(enumerate(levels[:-1]))):
        ancestors_df = level_df.filter("above IS NOT NULL").select("node", "above")
        stack_expr = (
            f"stack(2, node, depth, above, depth - {2**exponent}) AS (node, depth)"
        )
        paths_df = (
            paths_df.join(ancestors_df, "node", "left")
            .selectExpr("branch", "score", stack_expr)
            .filter("depth >= 0")
        )
    return paths_df.selectExpr(
        "node.conv_id", "branch", "score", "depth", "node.id AS message_id"
    )


def _build_ancestor_levels(messages: DataFrame) -> list[DataFrame]:
    """Build jump tables: level ``k`` holds the ``2**k``-th ancestor (``above``) and the path length and score to it.

    The ancestor is null once a jump goes past the root, and the message is then omitted from later levels.
    """
    levels, pending_count = [], None
    while True:
        level_df, metrics = materialize_measured(messages, climbing=count("above"))
        levels.append(level_df)
        # If no message reached a root in this iteration, the remaining ones are in a cycle or descend from one.
        if metrics["climbing"] in (0, pending_count):
            return levels
        pending_count = metrics["climbing"]
        pending_df = level_df.filter("above IS NOT NULL")
        ancestors_df = union_by_name([pending_df, _union_rooted_paths(levels)]).toDF(
            "above", "beyond", "further", "gained"
        )
        messages = pending_df.join(ancestors_df, "above").selectExpr(
            "node",
            "beyond AS above",
            "length + further AS length",
            "score + gained AS score",
        )


def _union_rooted_paths(levels: list[DataFrame]) -> DataFrame:
    return union_by_name(level_df.filter("above IS NULL") for level_df in levels)

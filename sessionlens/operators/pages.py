"""Page navigation analysis. A session's rows are ordered by time, then by page id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lag,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from sessionlens.functions.times import HOUR, period_index
from sessionlens.operators.actions import (
    action_second,
    filter_not_null,
    is_payment,
    filter_valid_time,
)
from sessionlens.operators.tasks import Task, explode_actions_by_task, task_ids
from sessionlens.plans.ordered import with_running_aggregate


def count_transitions(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count (``moves``) and total ``seconds`` of each page transition. A null ``to_page`` is an exit."""
    session_keys = [*by, "session_id"]
    views = (
        filter_valid_time(actions, "session_id", "page_id")
        .groupBy(*session_keys, "second", "page_id")
        .count()
    )
    views_with_next = with_running_aggregate(
        views,
        "next",
        F.min,
        struct("second", "page_id", "count"),
        keys=session_keys,
        order=[desc("second"), desc("page_id")],
        block=-period_index(col("second"), HOUR),
        inclusive=False,
    )
    # For repeated views of a page within a second, the last leads to the next page and the rest are self-transitions.
    next_transition = (
        "struct(next.page_id AS to_page, 1L AS moves, next.second - second AS seconds)"
    )
    self_transition = "struct(page_id AS to_page, count - 1 AS moves, 0L AS seconds)"
    return (
        views_with_next.selectExpr(
            *by,
            "page_id AS from_page",
            f"inline(array({next_transition}, {self_transition}))",
        )
        .filter("moves > 0")
        .groupBy(*by, "from_page", "to_page")
        .agg(F.sum("moves").alias("moves"), F.sum("seconds").alias("seconds"))
    )


def compute_transition_stats(actions: DataFrame) -> DataFrame:
    """Compute each page transition's count, share of all transitions from its source page, and mean duration."""
    return count_transitions(actions).select(
        "from_page",
        "to_page",
        "moves",
        (col("moves") / F.sum("moves").over(Window.partitionBy("from_page"))).alias(
            "share"
        ),
        (col("seconds") / col("moves")).alias("mean_seconds"),
    )


def summarize_landing_pages(actions: DataFrame) -> DataFrame:
    """Return the session count, bounce rate (no other page viewed) and payment rate for each landing page.

    A valid timestamp is required only to pick the landing page. Other page views and payments count without one.
    """
    view = when(isnotnull("second") & isnotnull("page_id"), struct("second", "page_id"))
    return (
        filter_not_null(actions, "session_id")
        .withColumn("second", action_second())
        .groupBy("session_id")
        .agg(
            F.min(view)["page_id"].alias("landing"),
            (F.min("page_id") == F.max("page_id")).alias("bounced"),
            bool_or(is_payment()).alias("paid"),
        )
        .filter("landing IS NOT NULL")
        .groupBy(col("landing").alias("page_id"))
        .agg(
            count("*").alias("sessions"),
            (count_if("bounced") / count("*")).alias("bounce_rate"),
            (count_if("paid") / count("*")).alias("payment_rate"),
        )
    )


def compute_flow_conversion(actions: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Compute hits and the conversion rate from the previous step for each step of each task's page flow.

    The first step counts all views of its page; later steps count transitions from the previous step's page.
    """
    page_views = "struct(CAST(NULL AS BIGINT) AS from_page, from_page AS to_page)"
    hits = (
        count_transitions(explode_actions_by_task(actions, tasks), ["task_id"])
        .selectExpr(
            "task_id",
            "moves",
            f"explode(array({page_views}, struct(from_page, to_page))) AS move",
        )
        .groupBy("task_id", "move")
        .agg(F.sum("moves").alias("hits"))
    )
    step_window = Window.partitionBy("task_id").orderBy("step")
    flow = lit(None).cast("array<bigint>")
    for task in tasks:
        pages = lit(list(task.page_flow or ())).cast("array<bigint>")
        flow = when(col("task_id") == task.task_id, pages).otherwise(flow)
    steps = (
        task_ids(actions.sparkSession, tasks)
        .select("task_id", posexplode(flow).alias("step", "to_page"))
        .withColumn(
            "move",
            struct(lag("to_page").over(step_window).alias("from_page"), "to_page"),
        )
    )
    return (
        steps.join(hits, ["task_id", "move"], "left")
        .select(
            "task_id",
            (col("step") + 1).alias("step"),
            "move.*",
            coalesce("hits", lit(0)).alias("hits"),
        )
        .withColumn(
            "conversion_rate", try_divide("hits", lag("hits").over(step_window))
        )
    )

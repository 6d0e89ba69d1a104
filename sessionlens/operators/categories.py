"""Click, order and payment metrics by category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_sub,
    desc,
    inline,
    lit,
    map_from_entries,
    struct,
    transform,
)

from sessionlens.functions.times import day_of
from sessionlens.operators import interactions
from sessionlens.operators.actions import filter_not_null, filter_valid_time
from sessionlens.operators.interactions import COUNT_COLUMNS
from sessionlens.plans.ordered import number_rows, top_per_group
from sessionlens.plans.reuse import materialize

TOP_CATEGORIES = 10
TOP_SESSIONS = 10


def get_visited_categories(actions: DataFrame) -> DataFrame:
    """Return the distinct categories that were clicked, ordered or paid for."""
    return (
        interactions.explode_events(actions, "category")
        .select("category_id")
        .distinct()
    )


def count_by_category(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count clicks, orders and payments per category."""
    return interactions.count(actions, "category", by)


def sum_category_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up category counts from a finer grain, such as per session."""
    return counts.groupBy(*by, "category_id").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )


def rank_categories(counts: DataFrame) -> DataFrame:
    """Assign each category a ``position`` by clicks, then orders, then payments, breaking ties by lower id."""
    ranked = number_rows(counts, interactions.ranking_order("category"))
    return ranked.select(col("position").cast("int"), "category_id", *COUNT_COLUMNS)


def top_categories(
    counts: DataFrame, limit: int = TOP_CATEGORIES, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` categories, using the same ordering as :func:`rank_categories`."""
    top = top_per_group(counts, by, interactions.ranking_order("category"), limit)
    return top.select(*by, "position", "category_id", *COUNT_COLUMNS)


def session_clicks(actions: DataFrame) -> DataFrame:
    """Compute ``click_count`` per category and session."""
    clicks = filter_not_null(
        actions, "click_category_id", "session_id"
    ).withColumnRenamed("click_category_id", "category_id")
    return clicks.groupBy("category_id", "session_id").agg(
        count("*").alias("click_count")
    )


def filter_top_category_clicks(
    session_counts: DataFrame, top: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Keep each session's click counts for the categories in ``top``. The top-N limit bounds the broadcast size."""
    join_keys = [*by, "category_id"]
    clicks = session_counts.filter("click_count > 0").select(
        *join_keys, "session_id", "click_count"
    )
    return clicks.join(broadcast(top.select(*join_keys)), join_keys, "left_semi")


def top_sessions(
    clicks: DataFrame, limit: int = TOP_SESSIONS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` sessions by clicks in each category, breaking ties by lower session id."""
    group_keys = [*by, "category_id"]
    ranked = top_per_group(
        clicks, group_keys, [desc("click_count"), "session_id"], limit
    )
    return ranked.select(*group_keys, "position", "session_id", "click_count")


def compute_daily_trend(actions: DataFrame) -> DataFrame:
    """Compute clicks, day-over-day change, rolling 7-day total and rank per clicked category and day with any clicks."""
    clicks = materialize(
        filter_valid_time(actions, "click_category_id")
        .groupBy(
            day_of(col("second")).alias("day"),
            col("click_category_id").alias("category_id"),
        )
        .agg(count("*").alias("click_count"))
    )
    # The day list and each category's map stay small, with at most one entry per calendar day.
    all_days = clicks.select(collect_set("day")).scalar()
    series = (
        clicks.groupBy("category_id")
        .agg(
            map_from_entries(collect_list(struct("day", "click_count"))).alias("clicks")
        )
        .withColumn("days", all_days)
        .select(
            "category_id",
            inline(transform("days", lambda day: _trend_for_day(col("clicks"), day))),
        )
    )
    return series.join(_rank_daily_click_counts(clicks), ["day", "click_count"]).select(
        "day", "category_id", "click_count", "change", "clicks_7d", "day_rank"
    )


def _trend_for_day(clicks_by_day: Column, day: Column) -> Column:
    daily_counts = [
        coalesce(clicks_by_day[date_sub(day, days_ago)], lit(0))
        for days_ago in range(7)
    ]
    return struct(
        day.alias("day"),
        daily_counts[0].alias("click_count"),
        (daily_counts[0] - daily_counts[1]).alias("change"),
        sum(daily_counts).alias("clicks_7d"),
    )


def _rank_daily_click_counts(clicks: DataFrame) -> DataFrame:
    """Rank each day's distinct click counts, including 0. There are far fewer distinct counts than categories."""
    histogram = clicks.groupBy("day", "click_count").agg(count("*").alias("categories"))
    zero_counts = clicks.select(
        "day", lit(0).alias("click_count"), lit(0).alias("categories")
    ).distinct()
    cumulative_count = F.sum("categories").over(
        Window.partitionBy("day").orderBy(desc("click_count"))
    )
    rank = (cumulative_count - col("categories") + 1).cast("int")
    return histogram.unionByName(zero_counts).select(
        "day", "click_count", rank.alias("day_rank")
    )

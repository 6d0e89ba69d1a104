"""Search keyword rankings and search-to-click attribution."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    struct,
    translate,
    trim,
    when,
)

from sessionlens.functions.times import HOUR, period_index
from sessionlens.operators.actions import is_click, is_search, filter_valid_time
from sessionlens.plans.ordered import with_running_aggregate, top_per_group
from sessionlens.plans.reuse import materialize


def daily_top_keywords(actions: DataFrame, limit: int = 10) -> DataFrame:
    """Return each date's top keywords by distinct session count, ignoring surrounding spaces and ASCII case."""
    keyword = translate(trim("search_keyword"), ascii_uppercase, ascii_lowercase)
    counts = (
        actions.filter(trim("search_keyword") != "")
        .groupBy("date", keyword.alias("keyword"))
        .agg(
            count_distinct("session_id").alias("sessions"), count("*").alias("searches")
        )
    )
    top_keywords = top_per_group(
        counts, ["date"], [desc("sessions"), desc("searches"), "keyword"], limit
    )
    return top_keywords.select("date", "position", "keyword", "sessions", "searches")


def attribute_clicks(actions: DataFrame) -> DataFrame:
    """Attribute each click to the session's latest search at or before it, then aggregate by keyword and category.

    Ties between searches in the same second go to the first keyword in code point order. Clicks with no preceding
    search are grouped under a null keyword.
    """
    second = col("second")
    keyword = col("keyword")
    grouped_events = _select_searches_and_clicks(actions).groupBy(
        "session_id", "second", "category_id"
    )
    attributed_events = with_running_aggregate(
        materialize(
            grouped_events.agg(
                F.min(keyword).alias("keyword"), count("*").alias("copies")
            )
        ),
        "search",
        F.min,
        when(keyword.isNotNull(), struct((-second).alias("age"), keyword)),
        keys=["session_id"],
        order=[second, keyword.asc_nulls_last()],
        block=period_index(second, HOUR),
    )
    delay = second + col("search.age")
    return (
        attributed_events.filter("category_id IS NOT NULL")
        .groupBy(col("search.keyword").alias("keyword"), "category_id")
        .agg(
            F.sum("copies").alias("click_count"),
            count_distinct("session_id").alias("sessions"),
            (F.sum(delay * col("copies")) / F.sum("copies")).alias("mean_delay"),
        )
    )


def searches_with_next_click(actions: DataFrame) -> DataFrame:
    """Return each search with its row count (``copies``) and the category of the session's first click at or after it.

    Ties between clicks in the same second go to the lowest category id. Searches with no such click are dropped.
    """
    second = col("second")
    category = col("category_id")
    grouped_events = _select_searches_and_clicks(actions).groupBy(
        "session_id", "second", "category_id", "keyword"
    )
    events_with_next_click = with_running_aggregate(
        materialize(grouped_events.agg(count("*").alias("copies"))),
        "click",
        F.min,
        when(category.isNotNull(), struct(second, category)),
        keys=["session_id"],
        order=[second.desc(), category.asc_nulls_last()],
        block=-period_index(second, HOUR),
    )
    return events_with_next_click.filter(
        "keyword IS NOT NULL AND click IS NOT NULL"
    ).select("session_id", "keyword", "click.category_id", "copies")


def _select_searches_and_clicks(actions: DataFrame) -> DataFrame:
    keyword = when(is_search(), col("search_keyword"))
    return filter_valid_time(
        actions.filter(is_search() | is_click()), "session_id"
    ).select(
        "session_id",
        "second",
        keyword.alias("keyword"),
        col("click_category_id").alias("category_id"),
    )

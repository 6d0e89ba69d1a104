"""Session summaries and their distributions. A session consists of all rows with the same non-null ``session_id``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, nullif, sort_array

from sessionlens.functions.buckets import BUCKETS
from sessionlens.functions.id_lists import join_with_commas
from sessionlens.functions.numbers import rounded_share
from sessionlens.functions.times import parse_time, to_second
from sessionlens.operators.actions import filter_not_null
from sessionlens.sources.schemas import Schema

SESSION_SCHEMA: Schema = {
    "session_id": "string",
    "user_id": "bigint",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "visit_length": "bigint",
    "step_length": "bigint",
}


def summarize(
    actions: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per session and ``by`` group, with the ``SESSION_SCHEMA`` columns and ``extra_aggs``.

    Each session is assigned its minimum user ID. Rows without a valid timestamp still count as steps. Partial
    aggregation runs before the shuffle, so even a very large session shuffles only one row per input partition.
    Streaming DataFrames are supported.
    """
    return (
        filter_not_null(actions, "session_id")
        .withColumn("time", parse_time(col("action_time")))
        .groupBy(*by, "session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            *_time_span("time", "time"),
            count("*").alias("step_length"),
            *extra_aggs,
        )
    )


def merge_summaries(
    summaries: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Merge partial session summaries computed from disjoint parts of the log."""
    return summaries.groupBy(*by, "session_id").agg(
        F.min("user_id").alias("user_id"),
        *_time_span("start_time", "end_time"),
        F.sum("step_length").alias("step_length"),
        *extra_aggs,
    )


def searched_keywords() -> Column:
    """Aggregate distinct non-empty keywords into a comma-separated string, sorted by code point."""
    keywords = collect_set(nullif("search_keyword", lit("")))
    return join_with_commas(sort_array(keywords)).alias("search_keywords")


def clicked_categories() -> Column:
    """Aggregate distinct clicked category IDs into a comma-separated string, sorted numerically."""
    return join_with_commas(sort_array(collect_set("click_category_id"))).alias(
        "click_category_ids"
    )


def roll_up(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize sessions, including their search keywords and clicked categories."""
    return summarize(actions, searched_keywords(), clicked_categories(), by=by)


def with_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Enrich sessions with the user's age, occupation, city and sex, dropping sessions with no matching user."""
    return sessions.join(
        users.select("user_id", "age", "professional", "city", "sex"), "user_id"
    )


def counter_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the total and per-bucket session counts, keyed by counter name."""
    return {
        "session_count": count("*"),
        **{bucket.label: bucket.count() for bucket in BUCKETS},
    }


def counters(sessions: DataFrame) -> DataFrame:
    """Return the total and per-bucket counts as (``counter``, ``sessions``) rows, including zero counts."""
    totals = sessions.agg(
        *(expr.alias(name) for name, expr in counter_aggregates().items())
    )
    return totals.unpivot([], None, "counter", "sessions")


def compute_histogram(sessions: DataFrame, measure: str) -> DataFrame:
    """Count ``sessions`` per ``bucket`` of ``visit_length`` or ``step_length``, including empty buckets."""
    totals = sessions.agg(
        *(
            bucket.count().alias(bucket.label)
            for bucket in BUCKETS
            if bucket.measure == measure
        )
    )
    return totals.unpivot([], None, "bucket", "sessions")


def compute_bucket_shares(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the session count and each bucket's share of it. Shares are null if there are no sessions."""
    total = count("step_length")
    shares = (
        rounded_share(bucket.count(), total).alias(bucket.ratio_column)
        for bucket in BUCKETS
    )
    return sessions.groupBy(*by).agg(total.alias("session_count"), *shares)


def _time_span(start_col: str, end_col: str) -> list[Column]:
    start_time = F.min(start_col)
    end_time = F.max(end_col)
    duration = to_second(end_time) - to_second(start_time)
    return [
        start_time.alias("start_time"),
        end_time.alias("end_time"),
        duration.alias("visit_length"),
    ]

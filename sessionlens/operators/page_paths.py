"""Mining of frequent page paths across sessions.

A session's page sequence is its page views ordered by time, then page id, with consecutive views of the same page
collapsed into one visit.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
)

from sessionlens.functions.times import HOUR, period_index
from sessionlens.operators.actions import filter_valid_time
from sessionlens.plans.reuse import materialize, materialize_measured, release
from sessionlens.plans.unions import union_by_name


def find_frequent_paths(
    actions: DataFrame,
    min_share: float = 0.002,
    min_sessions: int = 5,
    stretch_length: int = 256,
) -> DataFrame:
    """Find every contiguous ``path`` of two or more pages that meets the minimum support, with no ``length`` limit.

    Every prefix of a frequent path is also frequent, so each iteration extends only the longest paths found so far,
    up to twice their length. Sequences are split into overlapping chunks to avoid collecting a very long session
    into a single array.
    """
    visits, session_count = _sequence_page_visits(actions)
    is_frequent = col("sessions") >= max(
        min_sessions, math.ceil(Fraction(str(min_share)) * session_count)
    )
    chunks = _build_overlapping_chunks(visits, stretch_length)
    results = []
    length = 1
    while True:
        if 2 * length > stretch_length:
            release(chunks)
            stretch_length = 2 * length
            chunks = _build_overlapping_chunks(visits, stretch_length)
        candidates = chunks.filter(size("pages") > length).selectExpr(
            "session_id",
            "pages",
            f"explode(sequence(1, least(size(pages) - {length}, {stretch_length}))) AS start",
        )
        candidates = candidates.select(
            "session_id", F.slice("pages", "start", 2 * length).alias("ahead")
        )
        if results:
            candidates = candidates.join(
                results[-1], F.slice("ahead", 1, length) == col("path"), "left_semi"
            )
        extended_paths, metrics = materialize_measured(
            candidates.withColumn(
                "length", explode(sequence(lit(length + 1), size("ahead")))
            )
            .groupBy(F.slice("ahead", 1, "length").alias("path"))
            .agg(count_distinct("session_id").alias("sessions"))
            .filter(is_frequent),
            longest=F.max(size("path")),
        )
        results.append(extended_paths)
        length *= 2
        if metrics["longest"] != length:
            break
    return union_by_name(results).select(
        array_join(col("path").cast("array<string>"), ">").alias("path"),
        size("path").alias("length"),
        "sessions",
        try_divide("sessions", lit(session_count)).alias("share"),
    )


def _sequence_page_visits(actions: DataFrame) -> tuple[DataFrame, int]:
    """Return the visits with their ``page_id`` and sequence position (``place``), and the number of sessions.

    Sessions are sorted one hour at a time. A visit that spans an hour boundary appears in both hours with the
    same position.
    """
    views = sort_array(collect_set(struct("second", "page_id")))["page_id"]
    hourly_pages = materialize(
        filter_valid_time(actions, "session_id", "page_id")
        .groupBy("session_id", period_index(col("second"), HOUR).alias("hour"))
        .agg(views.alias("views"))
        .selectExpr(
            "session_id",
            "hour",
            "filter(views, (page, at) -> NOT page <=> get(views, at - 1)) AS pages",
        )
    )
    session_window = Window.partitionBy("session_id").orderBy("hour")
    overlap = col("first").eqNullSafe(col("before")).cast("int")
    offsets, metrics = materialize_measured(
        hourly_pages.selectExpr(
            "*",
            "size(pages) AS size",
            "pages[0] AS first",
            "element_at(pages, -1) AS last",
        )
        .drop("pages")
        .withColumn("before", lag("last").over(session_window))
        .withColumn(
            "start", F.sum(col("size") - overlap).over(session_window) - col("size")
        ),
        trails=count_if(isnull("before")),
    )
    visits = hourly_pages.join(offsets, ["session_id", "hour"]).selectExpr(
        "*", "posexplode(pages) AS (index, page_id)"
    )
    return (
        visits.selectExpr("session_id", "start + index AS place", "page_id"),
        metrics["trails"],
    )


def _build_overlapping_chunks(visits: DataFrame, stride: int) -> DataFrame:
    """Split each session into overlapping ``pages`` arrays of up to ``2 * stride`` visits, ``stride`` visits apart."""
    chunk_id = expr(
        f"explode(sequence(greatest(place div {stride} - 1, 0), place div {stride}))"
    )
    pages = sort_array(collect_set(struct("place", "page_id")))["page_id"]
    return materialize(
        visits.withColumn("stretch", chunk_id)
        .groupBy("session_id", "stretch")
        .agg(pages.alias("pages"))
    )

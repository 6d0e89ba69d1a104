"""Traffic analysis: sessionization, peak concurrency and bot detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    min_by,
    posexplode,
    sequence,
    struct,
    when,
)

from sessionlens.functions.times import HOUR, from_second, period_index
from sessionlens.operators.actions import filter_not_null, filter_valid_time
from sessionlens.plans.matching import semi_join
from sessionlens.plans.ordered import with_running_aggregate
from sessionlens.plans.reuse import materialize


def sessionize_visits(actions: DataFrame, max_gap_seconds: int = 1800) -> DataFrame:
    """Split each user's actions into visits at inactivity gaps longer than ``max_gap_seconds``.

    Such a gap cannot occur within a time slot of ``max_gap_seconds``, so only the slots need sorting. The number
    of slots per user is bounded by the time range, even for a hot key such as a shared account.
    """
    slot_keys = ["user_id", "slot"]
    session_slots = materialize(
        filter_valid_time(actions, "user_id")
        .withColumn("slot", period_index(col("second"), max_gap_seconds))
        .groupBy(*slot_keys, "session_id")
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            count("*").alias("actions"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_visit = col("first") - lag("last").over(user_window) <= max_gap_seconds
    visit_numbers = (
        session_slots.groupBy(*slot_keys)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opens", when(is_same_visit, 0).otherwise(1))
        .select(*slot_keys, F.sum("opens").over(user_window).alias("visit_no"))
    )
    return (
        session_slots.join(visit_numbers, slot_keys)
        .groupBy("user_id", "visit_no")
        .agg(
            from_second(F.min("first")).alias("start_time"),
            from_second(F.max("last")).alias("end_time"),
            F.sum("actions").alias("actions"),
            count_distinct("session_id").alias("logged_sessions"),
        )
    )


def compute_hourly_peak_concurrency(actions: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent sessions per hour and when it was first reached.

    Concurrency is measured at session starts, so hours in which no session starts are omitted.
    """
    second = col("second")
    boundary_counts = (
        filter_valid_time(actions, "session_id")
        .groupBy("session_id")
        .agg(array(F.min(second), F.max(second) + 1).alias("bounds"))
        .select(posexplode("bounds").alias("bound", "second"))
        .groupBy(second)
        .agg(
            count_if(col("bound") == 0).alias("started"),
            count_if(col("bound") == 1).alias("closed"),
        )
    )
    hour = period_index(second, HOUR)
    net_change = col("started") - col("closed")
    return (
        with_running_aggregate(
            boundary_counts,
            "open",
            F.sum,
            net_change,
            keys=[],
            order=[second],
            block=hour,
        )
        .filter("started > 0")
        .groupBy(from_second(hour * HOUR).alias("hour_start"))
        .agg(
            F.sum("started").alias("started"),
            F.max("open").alias("peak_open"),
            _earliest_time_of_max("open").alias("peak_time"),
        )
    )


def detect_bot_sessions(
    actions: DataFrame, min_actions: int = 20, window_seconds: int = 60
) -> DataFrame:
    """Find sessions with at least ``min_actions`` distinct actions in a sliding window of ``window_seconds``.

    At least half of a burst falls in one tumbling window of that length, so a cheap count per window rules out
    most sessions before full rows are deduplicated. Candidates are processed in blocks of at least an hour. Each
    block overlaps the start of the next so that bursts crossing a boundary are not missed.
    """
    second = col("second")
    counts = (
        filter_valid_time(actions, "session_id")
        .groupBy("session_id", period_index(second, window_seconds))
        .count()
    )
    candidate_ids = materialize(
        counts.filter(2 * col("count") >= min_actions).select("session_id").distinct()
    )
    block_size = max(HOUR, window_seconds)
    row_block = period_index(second, block_size)
    sliding_window = (
        Window.partitionBy("session_id", "block")
        .orderBy(second)
        .rangeBetween(0, window_seconds - 1)
    )
    # A plain join on session_id would keep each session in a single task for all downstream steps.
    candidate_actions = semi_join(
        filter_not_null(actions, "session_id"), candidate_ids, ["session_id"]
    )
    return (
        filter_valid_time(candidate_actions.distinct())
        .groupBy("session_id", second)
        .agg(F.min("user_id").alias("user_id"), count("*").alias("actions"))
        .withColumn(
            "block",
            explode(
                sequence(
                    period_index(second - window_seconds + 1, block_size), row_block
                )
            ),
        )
        .withColumn("burst", F.sum("actions").over(sliding_window))
        .filter(col("block") == row_block)
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.sum("actions").alias("actions"),
            F.max("burst").alias("peak_actions"),
            _earliest_time_of_max("burst").alias("peak_start"),
        )
        .filter(col("peak_actions") >= min_actions)
    )


def _earliest_time_of_max(column: str) -> Column:
    return from_second(min_by("second", struct(-col(column), "second")))

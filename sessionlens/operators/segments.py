"""Session metrics by demographic segment."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    grouping_id,
    struct,
)

from sessionlens.functions.times import HOUR, period_index
from sessionlens.operators import sessions
from sessionlens.operators.actions import is_payment
from sessionlens.plans.ordered import with_running_aggregate
from sessionlens.plans.reuse import materialize

DIMENSIONS = ("sex", "age_decade", "city")


def profile_sessions(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute session volume, payment, depth and duration metrics by sex, age decade and city, with subtotals.

    ``level`` is the grouping ID, a bitmask of the rolled-up dimensions (sex = 4, age decade = 2, city = 1). It
    distinguishes subtotal rows from nulls in the data.
    """
    segmented = materialize(
        sessions.with_users(
            sessions.summarize(actions, bool_or(is_payment()).alias("paid")), users
        )
        .withColumn("age_decade", (floor(col("age") / 10) * 10).try_cast("int"))
        .select(*DIMENSIONS, "user_id", "paid", "step_length", "visit_length")
    )
    totals = materialize(_compute_totals(segmented))
    return totals.join(_compute_medians(segmented, totals), "segment", "left").select(
        "segment.*",
        "sessions",
        "users",
        "paying_sessions",
        "mean_steps",
        "median_seconds",
    )


def _compute_totals(segmented: DataFrame) -> DataFrame:
    """Compute totals per segment.

    Each user belongs to one segment at the finest grain, so distinct user counts can be summed into subtotals.
    """
    base_totals = segmented.groupBy(*DIMENSIONS).agg(
        count("*").alias("sessions"),
        count_distinct("user_id").alias("users"),
        count_if("paid").alias("paying_sessions"),
        count("visit_length").alias("timed_sessions"),
        F.sum("step_length").alias("steps"),
    )
    return _cube_by_segment(base_totals).agg(
        _segment_key(),
        *(
            F.sum(name).alias(name)
            for name in ("sessions", "users", "paying_sessions", "timed_sessions")
        ),
        (F.sum("steps") / F.sum("sessions")).alias("mean_steps"),
    )


def _compute_medians(segmented: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute each segment's exact lower median duration, using a cumulative histogram to avoid sorting sessions."""
    base_counts = (
        segmented.filter("visit_length IS NOT NULL")
        .groupBy(*DIMENSIONS, "visit_length")
        .count()
    )
    histogram = _cube_by_segment(base_counts, "visit_length").agg(
        _segment_key(), F.sum("count").alias("count")
    )
    cumulative = with_running_aggregate(
        histogram.drop(*DIMENSIONS),
        "at_most",
        F.sum,
        col("count"),
        keys=["segment"],
        order=["visit_length"],
        block=period_index(col("visit_length"), HOUR),
    )
    return (
        cumulative.join(totals.select("segment", "timed_sessions"), "segment")
        .filter("2 * at_most >= timed_sessions")
        .groupBy("segment")
        .agg(F.min("visit_length").alias("median_seconds"))
    )


def _cube_by_segment(df: DataFrame, *fixed_cols: str) -> GroupedData:
    subsets = [
        subset
        for size in range(len(DIMENSIONS) + 1)
        for subset in combinations(DIMENSIONS, size)
    ]
    return df.groupingSets(
        [[*fixed_cols, *subset] for subset in subsets], *fixed_cols, *DIMENSIONS
    )


def _segment_key() -> Column:
    return struct(grouping_id().cast("int").alias("level"), *DIMENSIONS).alias(
        "segment"
    )

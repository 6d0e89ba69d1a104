"""User-level metrics from the action log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from sessionlens.functions.times import day_of, parse_time
from sessionlens.operators.actions import filter_not_null, is_payment, filter_valid_time


def compute_retention(actions: DataFrame) -> DataFrame:
    """Compute day-N retention, with users grouped into cohorts by their first active day."""
    first_day = F.min("day").over(Window.partitionBy("user_id"))
    cohort_users = F.max("active_users").over(Window.partitionBy("first_day"))
    return (
        filter_valid_time(actions, "user_id")
        .select("user_id", day_of(col("second")).alias("day"))
        .distinct()
        .withColumn("first_day", first_day)
        .groupBy("first_day", datediff("day", "first_day").alias("day_offset"))
        .agg(count("*").alias("active_users"))
        .select(
            "first_day",
            "day_offset",
            cohort_users.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def build_activity_profile(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize each registered user's activity, payments, recency, longest daily streak and favourite category."""
    active_dates = sort_array(collect_set(col("time").cast("date")))
    activity = (
        filter_not_null(actions, "user_id")
        .withColumn("time", parse_time(col("action_time")))
        .groupBy("user_id")
        .agg(
            count("*").alias("actions"),
            count_distinct("session_id").alias("sessions"),
            count_if(is_payment()).alias("payments"),
            F.max("time").alias("last_seen"),
            size(active_dates).cast("long").alias("active_days"),
            _longest_streak(active_dates).cast("long").alias("longest_streak"),
        )
    )
    category = col("click_category_id")
    favourite_categories = (
        filter_not_null(actions, "user_id", "click_category_id")
        .groupBy("user_id", category)
        .count()
        .groupBy("user_id")
        .agg(
            min_by(category, struct(-col("count"), category)).alias(
                "favourite_category"
            )
        )
    )
    return (
        users.select("user_id")
        .join(activity, "user_id", "left")
        .join(favourite_categories, "user_id", "left")
        .fillna(0, ["actions", "sessions", "payments", "active_days", "longest_streak"])
    )


def _longest_streak(sorted_days: Column) -> Column:
    def make_state(day: Column, streak: Column, longest: Column) -> Column:
        return struct(
            day.alias("day"), streak.alias("streak"), longest.alias("longest")
        )

    def update_state(acc: Column, day: Column) -> Column:
        streak = when(datediff(day, acc["day"]) == 1, acc["streak"] + 1).otherwise(1)
        return make_state(day, streak, greatest(acc["longest"], streak))

    return aggregate(
        sorted_days, make_state(lit(None).cast("date"), lit(0), lit(0)), update_state
    )["longest"]

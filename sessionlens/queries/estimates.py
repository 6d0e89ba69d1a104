"""Approximate queries based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import estimates, sessions
from sessionlens.sources.folders import new_shared_path
from sessionlens.sources.tables import read_table, write_table


def approx_daily_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, sessions and clicked products per day and over the full log."""
    return estimates.estimate_daily_audience(
        read_table(spark, data_dir, "user_visit_action")
    )


def approx_category_weekly_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches per category and use them to estimate each category's seven-day distinct user count."""
    sketches = estimates.build_daily_category_sketches(
        read_table(spark, data_dir, "user_visit_action")
    )
    sketch_path = (
        f"{output_dir or new_shared_path(spark, 'reach')}/category_day_sketches"
    )
    return estimates.estimate_weekly_reach(write_table(sketches, sketch_path))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of session duration and depth per day."""
    return estimates.estimate_daily_quantiles(
        sessions.summarize(read_table(spark, data_dir, "user_visit_action"))
    )


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keywords that account for at least 0.2% of all searches, with estimated counts."""
    return estimates.find_frequent_keywords(
        read_table(spark, data_dir, "user_visit_action")
    )

"""Approximate aggregations using mergeable, bounded-size sketches, which avoid shuffling distinct values."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from sessionlens.functions.times import day_of
from sessionlens.operators.actions import is_search, filter_valid_time

# 2^14 registers take at most 16 KiB and give a relative standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

_MERGE_SHARDS = 256


def estimate_daily_audience(actions: DataFrame) -> DataFrame:
    """Count rows and estimate distinct users, sessions and clicked products per date. A null date is the grand total."""
    distinct_columns = {
        "users": "user_id",
        "sessions": "session_id",
        "products": "click_product_id",
    }
    daily = actions.groupBy("date").agg(
        count("*").alias("actions"),
        *(
            _distinct_sketch(column).alias(name)
            for name, column in distinct_columns.items()
        ),
    )
    grand_total = daily.agg(
        coalesce(F.sum("actions"), lit(0)).alias("actions"),
        *(hll_union_agg(name).alias(name) for name in distinct_columns),
    )
    combined = daily.unionByName(grand_total, allowMissingColumns=True)
    return combined.withColumns(
        {name: hll_sketch_estimate(name) for name in distinct_columns}
    )


def build_daily_category_sketches(actions: DataFrame) -> DataFrame:
    """Count clicks by signed-in users and build an HLL sketch of those ``users`` per category and day."""
    return (
        filter_valid_time(actions, "user_id", "click_category_id")
        .groupBy(
            col("click_category_id").alias("category_id"),
            day_of(col("second")).alias("day"),
        )
        .agg(
            count("*").alias("click_count"), _distinct_sketch("user_id").alias("users")
        )
    )


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each category's daily and trailing 7-day distinct users using only the daily sketches."""
    same_day = col("days_later") == 0
    return (
        sketches.withColumn("days_later", explode(lit(list(range(7)))))
        .groupBy("category_id", date_add("day", "days_later").alias("day"))
        .agg(
            F.max(when(same_day, col("click_count"))).alias("click_count"),
            F.max(when(same_day, hll_sketch_estimate("users"))).alias("users_day"),
            hll_sketch_estimate(hll_union_agg("users")).alias("users_7d"),
        )
        .filter("click_count IS NOT NULL")
    )


def estimate_daily_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of session duration and depth per start date."""
    quantiles = percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        sessions.filter("start_time IS NOT NULL")
        .withColumn("start_date", col("start_time").cast("date"))
        .unpivot("start_date", ["visit_length", "step_length"], "measure", "value")
        .groupBy("start_date", "measure")
        .agg(
            count("*").alias("sessions"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def find_frequent_keywords(actions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all keywords with at least ``min_share`` of searches, with possible false positives just below it.

    The frequent-items sketch never undercounts, and is sized to overestimate a share by at most ``min_share / 8``.
    Sketches are merged in two levels, so no single task receives one from every input partition.
    """
    max_items_tracked = math.ceil(8 * 3.5 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        actions.filter(is_search())
        .withColumn("shard", pmod(spark_partition_id(), lit(_MERGE_SHARDS)))
        .groupBy("shard")
        .agg(
            count("*").alias("searches"),
            expr(f"approx_top_k_accumulate(search_keyword, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        # Group by a constant, because a global aggregate would try to combine zero sketches on empty input.
        .groupBy(lit("all"))
        .agg(
            F.sum("searches").alias("total_searches"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (keyword, searches)",
            "total_searches",
        )
        .filter(col("searches") / col("total_searches") >= min_share)
    )


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of ``column``. Values are hashed first because the sketch would skip empty strings."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), HLL_PRECISION)

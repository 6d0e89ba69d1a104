"""Data quality checks for rows that distort the session reports."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from sessionlens.functions.id_lists import has_invalid_entry
from sessionlens.functions.times import parse_time
from sessionlens.operators.actions import ID_LIST_COLUMNS, filter_not_null
from sessionlens.plans.repeats import DuplicateKeyFilter
from sessionlens.plans.unions import union_by_name

QUALITY_METRICS = (
    "total_rows",
    "extra_copies",
    "no_session",
    "no_user",
    "unknown_user",
    "unknown_product",
    "bad_time",
    "late_rows",
    "bad_list",
)


def audit(actions: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the ``QUALITY_METRICS`` row counts per stored date. A row may count toward several metrics."""
    metrics = union_by_name(
        [
            _compute_row_metrics(actions),
            _count_duplicates(actions),
            _count_orphans(actions, "user_id", users.select("user_id"), "unknown_user"),
            _count_orphans(
                actions,
                "click_product_id",
                products.select("product_id"),
                "unknown_product",
            ),
        ]
    )
    return metrics.groupBy("date").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in QUALITY_METRICS)
    )


def _compute_row_metrics(actions: DataFrame) -> DataFrame:
    event_date = col("day")
    return (
        actions.withColumn("day", parse_time(col("action_time")).cast("date"))
        .groupBy("date")
        .agg(
            count("*").alias("total_rows"),
            count_if(isnull("session_id")).alias("no_session"),
            count_if(isnull("user_id")).alias("no_user"),
            count_if(event_date.isNull()).alias("bad_time"),
            count_if(event_date < col("date").try_cast("date")).alias("late_rows"),
            count_if(
                reduce(
                    operator.or_,
                    (has_invalid_entry(col(name)) for name in ID_LIST_COLUMNS),
                )
            ).alias("bad_list"),
        )
    )


def _count_duplicates(actions: DataFrame) -> DataFrame:
    """Count duplicate rows. Only rows with a repeated hash are retained and compared on all columns."""
    candidates = DuplicateKeyFilter(actions, actions.columns).suspects(actions)
    duplicate_counts = candidates.groupBy(*actions.columns).agg(
        (count("*") - 1).alias("extra_copies")
    )
    return duplicate_counts.select("date", "extra_copies")


def _count_orphans(
    actions: DataFrame, key_column: str, known_ids: DataFrame, metric_name: str
) -> DataFrame:
    """Count rows whose non-null key is missing from ``known_ids``.

    Aggregating before the join reduces a hot key to one row per date, which avoids skew.
    """
    key_counts = (
        filter_not_null(actions, key_column)
        .groupBy("date", key_column)
        .agg(count("*").alias(metric_name))
    )
    return key_counts.join(known_ids.toDF(key_column), key_column, "left_anti").drop(
        key_column
    )

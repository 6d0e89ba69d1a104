"""Product recommendations from click histories.

The model is a mixture of two components: product popularity within a category, weighted by the user's past clicks
in that category, and global product popularity. The ``shelf`` column identifies the ranking scope, which is either
a single category or the whole catalog.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from sessionlens.operators.actions import filter_not_null
from sessionlens.plans.ordered import number_rows, top_per_group
from sessionlens.plans.reuse import materialize, materialize_counted

_GLOBAL_CATEGORY = "all"
_RANKS_PER_ROW = 1024


def recommend(
    actions: DataFrame, limit: int = 10, exploration: float = 3.0
) -> DataFrame:
    """Return the top ``limit`` unclicked products for each user with a click history.

    ``exploration`` is the weight of global popularity, as a pseudo-count of clicked products. The ranking within a
    scope is the same for all users, so a user who has clicked ``n`` of its products only needs the top ``n + limit``
    as candidates. Scoring only those gives the exact result without a cross join of users and products.
    """
    clicks = filter_not_null(
        actions, "user_id", "session_id", "click_product_id"
    ).selectExpr("user_id", "click_product_id AS product_id", "click_category_id")
    history, history_count = materialize_counted(
        clicks.groupBy("user_id", "product_id").agg(
            F.min("click_category_id").alias("category_id")
        )
    )
    products = materialize(_compute_product_stats(history))
    scopes = explode(array_compact(array(lit(_GLOBAL_CATEGORY), "category")))
    ranked = number_rows(
        products.withColumn("shelf", scopes),
        [desc("users"), "product_id"],
        ["shelf"],
        "rank",
    )
    scoped_history = history.join(products, "product_id").withColumn("shelf", scopes)
    user_scope_counts = materialize(scoped_history.groupBy("user_id", "shelf").count())
    category_score = when(
        col("shelf") != _GLOBAL_CATEGORY, col("count") * col("category_share")
    ).otherwise(0)
    scores = (
        explode_ranks(user_scope_counts, col("count") + limit)
        .join(ranked, ["shelf", "rank"])
        .groupBy("user_id", "product_id")
        .agg(
            F.max(category_score + exploration * col("users") / history_count).alias(
                "score"
            )
        )
        .join(history, ["user_id", "product_id"], "left_anti")
    )
    top = top_per_group(scores, ["user_id"], [desc("score"), "product_id"], limit)
    return top.select("user_id", "position", "product_id", "score")


def explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Repeat each row for every ``rank`` from 1 to ``max_rank``, repartitioning long ranges in chunks to avoid skew."""
    first_rank = col("first_rank")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn(
            "first_rank", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
        )
        .repartition(num_partitions, *df.columns, first_rank)
        .withColumn(
            "rank",
            explode(
                sequence(first_rank, least(first_rank + _RANKS_PER_ROW - 1, max_rank))
            ),
        )
        .drop(first_rank)
    )


def _compute_product_stats(history: DataFrame) -> DataFrame:
    """Compute each product's number of ``users``, its most common ``category`` and its share of that category."""
    products = (
        history.groupBy("product_id", "category_id")
        .count()
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("users"),
            max_by("category_id", struct("count", "category_id"))
            .cast("string")
            .alias("category"),
        )
    )
    category_totals = products.groupBy("category").agg(
        F.sum("users").alias("category_users")
    )
    share = col("users") / col("category_users")
    return (
        products.join(category_totals, "category", "left")
        .withColumn("category_share", share)
        .drop("category_users")
    )

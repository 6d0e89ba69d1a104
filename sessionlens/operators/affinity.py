"""Category and product affinity: lift, Jaccard similarity and association rules."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from sessionlens.functions.id_lists import join_with_commas, parse_ids
from sessionlens.operators.actions import filter_not_null, is_order
from sessionlens.plans.pairs import TILE_SIZE, count_co_occurrences
from sessionlens.plans.reuse import materialize, materialize_measured
from sessionlens.plans.unions import union_by_name


def compute_category_lift(actions: DataFrame) -> DataFrame:
    """Compute the lift of every pair of categories clicked in the same session."""
    clicks = _get_session_items(actions, "click_category_id")
    session_counts = clicks.groupBy("item").count()
    total_sessions = clicks.select(count_distinct("group")).scalar()
    marginal_product = col("sessions_a").cast("double") * col("sessions_b")
    return (
        count_co_occurrences(clicks)
        .toDF("category_a", "category_b", "sessions_both")
        .join(session_counts.toDF("category_a", "sessions_a"), "category_a")
        .join(session_counts.toDF("category_b", "sessions_b"), "category_b")
        .select("category_a", "category_b", "sessions_both", "sessions_a", "sessions_b")
        .withColumn(
            "lift",
            col("sessions_both").cast("double") * total_sessions / marginal_product,
        )
    )


def find_similar_products(
    actions: DataFrame, min_similarity: float = 0.25, min_shared: int = 3
) -> DataFrame:
    """Find all product pairs whose sets of clicking sessions meet the overlap and Jaccard similarity thresholds.

    Uses prefix filtering: if a pair needs ``n`` shared sessions, at least one must be outside a product's ``n - 1``
    largest, so those are skipped during candidate generation. ``n`` is higher when the other product has more
    sessions (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Bots that click
    everything therefore generate candidates only where bot sessions alone could meet the thresholds. The skipped
    sessions are checked afterwards for the pairs that could still qualify, so the result is exact.
    """
    clicks = _get_session_items(actions, "click_product_id")
    session_sizes = materialize(clicks.groupBy("group").agg(count("*").alias("size")))
    clicks = materialize(clicks.join(session_sizes, "group"))
    products = materialize(
        _compute_session_size_limits(clicks, min_similarity, min_shared)
    )

    def meets_thresholds(overlap: Column) -> Column:
        return (overlap >= min_shared) & (
            _jaccard_similarity(overlap) >= min_similarity
        )

    # Any shared session not yet counted is larger than the lower of the two products' size limits.
    a_is_lower = col("a.limit") <= col("b.limit")
    lower, higher = (
        when(a_is_lower, col(side)).otherwise(col(other_side))
        for side, other_side in ("ab", "ba")
    )
    max_overlap = least(col("together") + lower["unused"], "a.audience")
    candidates = materialize(
        _meetings(clicks.join(products, "item"))
        .filter(meets_thresholds(max_overlap))
        .withColumns(
            {
                "item_a": least("a.item", "b.item"),
                "item_b": greatest("a.item", "b.item"),
            }
        )
        .withColumns(
            {"item": lower["item"], "limit": lower["limit"], "other": higher["item"]}
        )
    )
    overlap_above_limit = (
        candidates.join(
            clicks.join(products, "item").filter("size > as_smaller.limit"), "item"
        )
        .filter("size > limit")
        .join(
            clicks.selectExpr("group", "item AS other"), ["group", "other"], "left_semi"
        )
        .groupBy("item_a", "item_b")
        .count()
    )
    overlap = col("together") + coalesce("count", lit(0))
    return (
        candidates.join(overlap_above_limit, ["item_a", "item_b"], "left")
        .filter(meets_thresholds(overlap))
        .select("item_a", "item_b", overlap, _jaccard_similarity(overlap))
        .toDF("product_a", "product_b", "shared_sessions", "similarity")
    )


def mine_association_rules(
    actions: DataFrame,
    min_support: float = 0.002,
    min_baskets: int = 5,
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine association rules from frequent itemsets of two or three categories that are ordered together.

    Uses the Apriori algorithm (Agrawal and Srikant, "Fast Algorithms for Mining Association Rules", 1994): pairs
    are built only from frequent categories, and a triple is counted only if all three of its pairs are frequent.
    """
    baskets, metrics = materialize_measured(
        actions.filter(is_order())
        .groupBy(
            sort_array(array_distinct(parse_ids(col("order_category_ids")))).alias(
                "items"
            )
        )
        .agg(count("*").alias("weight"))
        .withColumn("group", monotonically_increasing_id()),
        total=F.sum("weight"),
    )
    total_baskets = metrics["total"] or 0
    is_frequent = col("baskets") >= max(
        min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets)
    )

    basket_items = baskets.select("group", "weight", explode("items").alias("item"))
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(F.sum("weight").alias("baskets"))
        .filter(is_frequent)
    )
    pairs = count_co_occurrences(
        basket_items.join(frequent_items, "item", "left_semi")
    ).withColumnRenamed("together", "baskets")
    pairs = materialize(pairs.filter(is_frequent))

    single_itemsets = frequent_items.select(array("item").alias("items"), "baskets")
    pair_itemsets = pairs.select(array("item_a", "item_b").alias("items"), "baskets")
    confidence = col("baskets") / col("antecedent_baskets")
    return (
        union_by_name(
            [pair_itemsets, _count_triples(baskets, pairs).filter(is_frequent)]
        )
        .withColumn("consequent", explode("items"))
        .withColumn("antecedent", array_except("items", array("consequent")))
        .join(
            union_by_name([single_itemsets, pair_itemsets]).toDF(
                "antecedent", "antecedent_baskets"
            ),
            "antecedent",
        )
        .join(frequent_items.toDF("consequent", "consequent_baskets"), "consequent")
        .filter(confidence >= min_confidence)
        .select(
            join_with_commas(col("antecedent")).alias("antecedent"),
            "consequent",
            "baskets",
            confidence.alias("confidence"),
            (confidence / (col("consequent_baskets") / total_baskets)).alias("lift"),
        )
    )


def _get_session_items(actions: DataFrame, column: str) -> DataFrame:
    clicks = (
        filter_not_null(actions, "session_id", column)
        .select("session_id", column)
        .distinct()
    )
    return materialize(clicks.toDF("group", "item")).withColumn("weight", lit(1))


def _compute_session_size_limits(
    clicks: DataFrame, min_similarity: float, min_shared: int
) -> DataFrame:
    """Compute each product's session count (``audience``) and its two session size limits for candidate generation.

    ``as_smaller`` and ``as_larger`` each hold the ``limit`` for that role in a pair and the number of sessions
    above it (``unused``). The windows run over a product's distinct session sizes rather than its sessions.
    Products with too few sessions to qualify for any pair are dropped.
    """
    product_window = Window.partitionBy("item")
    cumulative_count = col("at_least")
    session_count = col("audience")

    def compute_limit(min_union_size: Column) -> Column:
        cutoff = struct(
            col("size").alias("limit"),
            (cumulative_count - col("count")).alias("unused"),
        )
        return F.max(when(cumulative_count / min_union_size >= min_similarity, cutoff))

    return (
        clicks.groupBy("item", "size")
        .count()
        .withColumn(
            "at_least", F.sum("count").over(product_window.orderBy(desc("size")))
        )
        .withColumn("audience", F.sum("count").over(product_window))
        .filter(cumulative_count >= min_shared)
        .groupBy("item", "audience")
        .agg(
            compute_limit(2 * session_count - cumulative_count).alias("as_smaller"),
            compute_limit(session_count).alias("as_larger"),
        )
    )


def _meetings(clicks: DataFrame) -> DataFrame:
    """Count the shared sessions within both size limits for each product ``a`` and a product ``b`` with more sessions.

    The ``b`` side of each session is hashed into tiles, which salts the join so huge sessions do not cause skew.
    """

    def build_join_side(role: str, alias: str, tile_expr: str) -> DataFrame:
        product_expr = f"struct(audience, item, {role}.limit, {role}.unused) AS {alias}"
        return clicks.filter(f"size > 1 AND size <= {role}.limit").selectExpr(
            "group", product_expr, f"{tile_expr} AS tile"
        )

    num_tiles = f"ceil(size / {TILE_SIZE})"
    return (
        build_join_side("as_smaller", "a", f"explode(sequence(0L, {num_tiles} - 1))")
        .join(
            build_join_side("as_larger", "b", f"pmod(xxhash64(item), {num_tiles})"),
            ["group", "tile"],
        )
        .filter("a < b AND a.item <> b.item")
        .groupBy("a", "b")
        .agg(count("*").alias("together"))
    )


def _jaccard_similarity(overlap: Column) -> Column:
    return overlap / (col("a.audience") + col("b.audience") - overlap)


def _count_triples(baskets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the triples whose three pairs are frequent. The support threshold bounds each adjacency list's size."""
    adjacency_lists = pairs.groupBy("item_a").agg(collect_list("item_b"))

    def extend_itemsets(itemsets: DataFrame, column: str) -> DataFrame:
        extended = itemsets.withColumn(column, explode("items")).join(
            adjacency_lists.toDF(column, "partners"), column
        )
        return extended.withColumn("items", array_intersect("partners", "items")).drop(
            "partners"
        )

    return (
        extend_itemsets(
            extend_itemsets(baskets.filter(size("items") >= 3), "first").filter(
                size("items") >= 2
            ),
            "second",
        )
        .withColumn("third", explode("items"))
        .groupBy(array("first", "second", "third").alias("items"))
        .agg(F.sum("weight").alias("baskets"))
    )

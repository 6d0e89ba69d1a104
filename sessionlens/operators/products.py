"""Product attributes and product popularity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    forall,
    lit,
    posexplode_outer,
    when,
)

from sessionlens.functions.json_text import (
    parse_document,
    parse_integer,
    parse_number,
    variant_to_text,
)
from sessionlens.operators import interactions
from sessionlens.operators.actions import filter_not_null
from sessionlens.operators.tasks import Task, explode_actions_by_task
from sessionlens.plans.ordered import top_per_group

# Spark parses a single JSON object as a one-element array, so this schema covers both forms of ``extend_info``.
_ATTRIBUTES_SCHEMA = (
    "array<struct<product_status: string, brand: variant, price: string>>"
)


def flatten_attributes(products: DataFrame) -> DataFrame:
    """Flatten ``extend_info`` to one row per JSON object. Any other content yields one row with ``readable`` false."""
    objects = col("objects")
    all_objects_valid = forall(objects, lambda element: element.isNotNull())
    attributes = col("attributes")
    return (
        products.withColumn(
            "objects", parse_document(col("extend_info"), _ATTRIBUTES_SCHEMA)
        )
        .select(
            "product_id",
            posexplode_outer(when(all_objects_valid, objects)).alias(
                "position", "attributes"
            ),
        )
        .select(
            "product_id",
            coalesce("position", lit(0)).alias("position"),
            attributes.isNotNull().alias("readable"),
            parse_integer(attributes["product_status"], "int").alias("product_status"),
            variant_to_text(attributes["brand"]).alias("brand"),
            parse_number(attributes["price"]).alias("price"),
        )
    )


def get_top_products_by_city(
    actions: DataFrame, users: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the most clicked products per user city, with their names and shares of the city's clicks."""
    clicks = (
        filter_not_null(actions, "user_id", "click_product_id")
        .groupBy("user_id", col("click_product_id").alias("product_id"))
        .agg(count("*").alias("click_count"))
        .join(users.filter("city <> ''").select("user_id", "city"), "user_id")
        .groupBy("city", "product_id")
        .agg(F.sum("click_count").alias("click_count"))
    )
    city_totals = clicks.groupBy("city").agg(F.sum("click_count").alias("city_clicks"))
    share = col("click_count") / col("city_clicks")
    return (
        top_per_group(clicks, ["city"], [desc("click_count"), "product_id"], limit)
        .join(city_totals, "city")
        .join(products, "product_id", "left")
        .select(
            "city",
            "position",
            "product_id",
            "product_name",
            "click_count",
            share.alias("city_share"),
        )
    )


def get_top_products_by_task(
    actions: DataFrame, products: DataFrame, tasks: Sequence[Task], limit: int = 10
) -> DataFrame:
    """Return the top products and their names for each task's date range, ranked by clicks, orders, then payments."""
    counts = interactions.count(
        explode_actions_by_task(actions, tasks), "product", ["task_id"]
    )
    return (
        top_per_group(counts, ["task_id"], interactions.ranking_order("product"), limit)
        .join(products, "product_id", "left")
        .select(
            "task_id",
            "position",
            "product_id",
            "product_name",
            *interactions.COUNT_COLUMNS
        )
    )

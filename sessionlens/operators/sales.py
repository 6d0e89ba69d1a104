"""Sales metrics for orders and payments, valued at catalogue prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from sessionlens.operators import interactions
from sessionlens.operators.products import flatten_attributes


def compute_daily_sales(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate ordered and paid units, their value, and distinct buyers by date, brand and product status.

    Rows are deduplicated, but repeated ids in a list count as separate units. Attributes come from a product's first
    JSON object and are null for unknown products. ``unpriced_units`` counts paid units without a valid price.
    """
    purchases = actions.filter(
        "order_product_ids IS NOT NULL OR pay_product_ids IS NOT NULL"
    ).distinct()
    units = interactions.count(
        purchases.withColumn("click_product_id", lit(None)),
        "product",
        ["date", "user_id"],
    )
    price = col("price")
    ordered_units = col("order_count")
    paid_units = col("pay_count")
    catalogue = flatten_attributes(products).filter("position = 0")
    catalogue = catalogue.withColumn("price", when(F.abs(price) < float("inf"), price))

    def sum_or_zero(value: Column, name: str) -> Column:
        return coalesce(F.sum(value), lit(0)).alias(name)

    return (
        units.join(catalogue, "product_id", "left")
        .groupBy("date", "brand", "product_status")
        .agg(
            sum_or_zero(ordered_units, "ordered_units"),
            sum_or_zero(paid_units, "paid_units"),
            sum_or_zero(ordered_units * price, "ordered_value"),
            sum_or_zero(paid_units * price, "paid_value"),
            sum_or_zero(when(price.isNull(), paid_units), "unpriced_units"),
            count_distinct(when(paid_units > 0, col("user_id"))).alias("buyers"),
        )
    )

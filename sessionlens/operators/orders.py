"""Matching orders to subsequent payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    posexplode,
    sequence,
    when,
)

from sessionlens.functions.id_lists import parse_ids
from sessionlens.functions.times import DAY, period_index
from sessionlens.operators.actions import filter_valid_time


def explode_orders_and_payments(
    actions: DataFrame, key_column: str, timeout_seconds: int
) -> DataFrame:
    """Explode orders and payments into rows of ``key_column``, ``product_id``, ``block``, ``second``, ``is_payment``.

    Time is bucketed into blocks of ``timeout_seconds``, and each payment is replicated into the preceding block,
    so an order's block contains every payment that could settle it. Supports streaming.
    """
    orders = col("order_product_ids")
    payments = col("pay_product_ids")
    block = period_index(col("second"), timeout_seconds)
    return (
        filter_valid_time(
            actions.filter(orders.isNotNull() | payments.isNotNull()), key_column
        )
        .select(
            key_column,
            "second",
            posexplode(array(orders, payments)).alias("blocks_back", "ids"),
        )
        .withColumn("product_id", explode(parse_ids(col("ids"))))
        .withColumn("block", explode(sequence(block - col("blocks_back"), block)))
        .select(
            key_column,
            "product_id",
            "block",
            "second",
            (col("blocks_back") == 1).alias("is_payment"),
        )
    )


def summarize_unpaid_by_product(
    actions: DataFrame, timeout_seconds: int = DAY
) -> DataFrame:
    """Return the order count, unpaid order count and mean time to payment for each product.

    Orders are deduplicated by user, time and product, and are unpaid unless the same user pays within
    ``timeout_seconds``. One payment may settle several orders.
    """
    keys = ["user_id", "product_id", "block"]
    second = col("second")
    is_payment = col("is_payment")
    lookahead_window = Window.partitionBy(*keys).orderBy(second.desc())
    delay = col("next_payment") - second
    delay_if_paid = when(delay <= timeout_seconds, delay)
    return (
        explode_orders_and_payments(actions, "user_id", timeout_seconds)
        .distinct()
        .withColumn(
            "next_payment", F.min(when(is_payment, second)).over(lookahead_window)
        )
        .filter(~is_payment)
        .groupBy("product_id")
        .agg(
            count("*").alias("order_count"),
            count_if(delay_if_paid.isNull()).alias("unpaid_count"),
            avg(delay_if_paid).alias("mean_seconds_to_pay"),
        )
    )

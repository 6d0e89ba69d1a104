"""Click, order and payment events per item. ``item_type`` is either ``"category"`` or ``"product"``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    posexplode,
    size,
    when,
)

from sessionlens.functions.id_lists import parse_ids

EVENT_KINDS = ("click", "order", "pay")
COUNT_COLUMNS = tuple(f"{kind}_count" for kind in EVENT_KINDS)


def explode_events(
    actions: DataFrame, item_type: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one (``<item_type>_id``, ``kind``) row per click and per ordered or paid id, in a single scan."""

    def empty_if_null(ids: Column) -> Column:
        return coalesce(ids, array().cast("array<bigint>"))

    click = col(f"click_{item_type}_id")
    orders = col(f"order_{item_type}_ids")
    payments = col(f"pay_{item_type}_ids")
    index = col("index")
    kind = (
        when(index < col("first_order"), "click")
        .when(index < col("first_payment"), "order")
        .otherwise("pay")
    )
    return (
        actions.filter(click.isNotNull() | orders.isNotNull() | payments.isNotNull())
        .select(
            *by,
            empty_if_null(when(click.isNotNull(), array(click))).alias("clicked"),
            empty_if_null(parse_ids(orders)).alias("ordered"),
            empty_if_null(parse_ids(payments)).alias("paid"),
        )
        .withColumns(
            {
                "first_order": size("clicked"),
                "first_payment": size("clicked") + size("ordered"),
            }
        )
        .select(
            "*",
            posexplode(concat("clicked", "ordered", "paid")).alias(
                "index", f"{item_type}_id"
            ),
        )
        .select(*by, f"{item_type}_id", kind.alias("kind"))
    )


def count(actions: DataFrame, item_type: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` per item. Duplicate ids in a list are counted separately. Supports streaming."""
    counts = (
        count_if(col("kind") == kind).alias(name)
        for kind, name in zip(EVENT_KINDS, COUNT_COLUMNS)
    )
    return (
        explode_events(actions, item_type, by)
        .groupBy(*by, f"{item_type}_id")
        .agg(*counts)
    )


def ranking_order(item_type: str) -> list[Column]:
    """Return the sort keys for ranking items: clicks, orders and payments descending, then id ascending."""
    return [*map(desc, COUNT_COLUMNS), asc(f"{item_type}_id")]

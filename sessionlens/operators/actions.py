"""Row-level predicates and transformations for the action log.

The log has no type column. The action type (search, click, order or payment) is inferred from the populated fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, when

from sessionlens.functions.id_lists import has_id, parse_ids
from sessionlens.functions.times import hour_key, parse_time, to_second
from sessionlens.plans.reuse import with_columns_evaluated_once

ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)


def is_search() -> Column:
    return col("search_keyword").isNotNull() & (col("search_keyword") != "")


def is_click() -> Column:
    return col("click_category_id").isNotNull()


def is_order() -> Column:
    return has_id(col("order_category_ids"))


def is_payment() -> Column:
    return has_id(col("pay_category_ids"))


def action_second() -> Column:
    """Return the action time in epoch seconds, or null if it is missing or invalid."""
    return to_second(parse_time(col("action_time")))


def dated_between(start_date: str | None, end_date: str | None) -> Column:
    """Return a predicate that checks whether ``date`` is in an inclusive range. A ``None`` bound is open-ended.

    The column is compared without conversion, so the filter can prune partitions and row groups.
    """
    start_condition = lit(True) if start_date is None else col("date") >= start_date
    end_condition = lit(True) if end_date is None else col("date") <= end_date
    return start_condition & end_condition


def filter_not_null(actions: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    for column in columns:
        actions = actions.filter(col(column).isNotNull())
    return actions


def filter_valid_time(actions: DataFrame, *required: str) -> DataFrame:
    """Keep rows with non-null ``required`` columns and a valid action time, which is added as ``second``."""
    return with_columns_evaluated_once(
        filter_not_null(actions, *required), second=action_second()
    ).filter("second IS NOT NULL")


def normalize(actions: DataFrame) -> DataFrame:
    """Parse timestamps and comma-separated id lists, add an hour key and replace empty keywords with null."""

    def parse_id_column(column: str) -> Column:
        return when(has_id(col(column)), parse_ids(col(column))).alias(column)

    return actions.withColumn("action_ts", parse_time(col("action_time"))).select(
        "date",
        "user_id",
        "session_id",
        "page_id",
        "action_ts",
        hour_key(col("action_ts")).alias("date_hour"),
        nullif("search_keyword", lit("")).alias("search_keyword"),
        "click_category_id",
        "click_product_id",
        *map(parse_id_column, ID_LIST_COLUMNS),
    )


def clear_click_placeholder(actions: DataFrame, placeholder: int) -> DataFrame:
    """Set both click ids to null where both equal ``placeholder``, a sentinel some collectors write for "no click"."""
    columns = ("click_category_id", "click_product_id")
    no_click = (col(columns[0]) == placeholder) & (col(columns[1]) == placeholder)
    return actions.withColumns(
        {name: when(no_click, None).otherwise(col(name)) for name in columns}
    )


def with_login_and_age(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Join each action to its user's login name and age, dropping actions of unknown users.

    Spark uses a broadcast join while the user table is under the broadcast threshold. Above it, Spark uses a
    shuffle join and splits the skewed partitions of very active users.
    """
    joined = actions.join(users, "user_id")
    return joined.select(
        col("user_id").alias("userid"), "username", "age", "date", "action_time"
    )

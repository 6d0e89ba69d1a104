"""Category and product queries over the full action log."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import affinity, categories, products, sales
from sessionlens.operators.tasks import load_valid_tasks
from sessionlens.plans.reuse import materialize
from sessionlens.queries import shared_sql as sql
from sessionlens.sources.folders import new_shared_path
from sessionlens.sources.tables import read_table, overwrite_partitions

_COUNTS = sql.item_counts("user_visit_action")


def visited_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories that were clicked, ordered or paid for."""
    return categories.get_visited_categories(
        read_table(spark, data_dir, "user_visit_action")
    )


VISITED_CATEGORIES_SQL = f"SELECT category_id FROM ({_COUNTS})"


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders and payments for each visited category."""
    return categories.count_by_category(
        read_table(spark, data_dir, "user_visit_action")
    )


CATEGORY_COUNTS_SQL = _COUNTS


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all visited categories by clicks, then orders, then payments."""
    return categories.rank_categories(category_counts(spark, data_dir))


CATEGORY_RANKING_SQL = f"SELECT row_number() OVER (ORDER BY {sql.CATEGORY_ORDER_BY})::INT AS position, * FROM ({_COUNTS})"


def session_category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per session and category."""
    return categories.session_clicks(read_table(spark, data_dir, "user_visit_action"))


SESSION_CATEGORY_CLICKS_SQL = """
SELECT click_category_id AS category_id, session_id, count(*) AS click_count
FROM user_visit_action WHERE click_category_id IS NOT NULL AND session_id IS NOT NULL GROUP BY ALL
"""


def top_category_session_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per session for each of the top ten categories."""
    top_categories = categories.top_categories(category_counts(spark, data_dir))
    return categories.filter_top_category_clicks(
        session_category_clicks(spark, data_dir), top_categories
    )


TOP_CATEGORY_SESSION_CLICKS_SQL = f"""
SELECT * FROM ({SESSION_CATEGORY_CLICKS_SQL})
WHERE category_id IN (SELECT category_id FROM ({CATEGORY_RANKING_SQL}) WHERE position <= 10)
"""


def top_sessions_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sessions by click count for each of the top ten categories."""
    return categories.top_sessions(top_category_session_clicks(spark, data_dir))


TOP_SESSIONS_PER_CATEGORY_SQL = f"""
SELECT category_id,
       row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id)::INT AS position,
       session_id, click_count
FROM ({TOP_CATEGORY_SESSION_CLICKS_SQL}) QUALIFY position <= 10
"""


def category_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's daily clicks, day-over-day change, rolling seven-day total and daily rank."""
    return categories.compute_daily_trend(
        read_table(spark, data_dir, "user_visit_action")
    )


CATEGORY_DAILY_TREND_SQL = f"""
WITH {sql.ACTIONS_CTE},
clicks AS (
    SELECT ts::DATE AS day, click_category_id AS category_id, count(*) AS clicks
    FROM actions WHERE ts IS NOT NULL AND click_category_id IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT day, category_id, coalesce(clicks, 0) AS click_count
    FROM (SELECT category_id, unnest((SELECT list(DISTINCT day) FROM clicks)) AS day FROM clicks GROUP BY category_id)
    LEFT JOIN clicks USING (day, category_id))
SELECT *,
       (2 * click_count - sum(click_count) OVER (days RANGE INTERVAL 1 DAY PRECEDING))::BIGINT AS change,
       (sum(click_count) OVER (days RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS clicks_7d,
       rank() OVER (PARTITION BY day ORDER BY click_count DESC)::INT AS day_rank
FROM grid WINDOW days AS (PARTITION BY category_id ORDER BY day)
"""


def _pairs_sql(column: str) -> str:
    return f"""
clicks AS (
    SELECT DISTINCT session_id, {column} AS item FROM user_visit_action
    WHERE session_id IS NOT NULL AND {column} IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY item) AS audience FROM clicks),
pairs AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS shared, a.audience AS size_a, b.audience AS size_b
    FROM sized a JOIN sized b ON a.session_id = b.session_id AND a.item < b.item GROUP BY ALL)"""


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift for each pair of categories clicked in the same session."""
    return affinity.compute_category_lift(
        read_table(spark, data_dir, "user_visit_action")
    )


CATEGORY_AFFINITY_SQL = f"""
WITH {_pairs_sql("click_category_id")}
SELECT item_a AS category_a, item_b AS category_b, shared AS sessions_both, size_a AS sessions_a,
       size_b AS sessions_b, shared * (SELECT count(DISTINCT session_id) FROM clicks) / (size_a * size_b) AS lift
FROM pairs
"""


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar product pairs by the Jaccard similarity of their click sessions, with no false negatives."""
    return affinity.find_similar_products(
        read_table(spark, data_dir, "user_visit_action")
    )


APPROX_SIMILAR_PRODUCTS_SQL = f"""
WITH {_pairs_sql("click_product_id")}
SELECT item_a AS product_a, item_b AS product_b, shared AS shared_sessions,
       shared / (size_a + size_b - shared) AS similarity
FROM pairs WHERE shared >= 3 AND similarity >= 0.25
"""


def order_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between categories that are ordered together."""
    return affinity.mine_association_rules(
        read_table(spark, data_dir, "user_visit_action")
    )


ORDER_BASKET_RULES_SQL = f"""
WITH all_baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, list_distinct({sql.ids("order_category_ids")}) AS items
    FROM user_visit_action WHERE len(items) > 0),
members AS (SELECT basket, unnest(items) AS item FROM all_baskets),
sets AS (
    SELECT items, count(*) AS baskets
    FROM (SELECT [item] AS items FROM members
          UNION ALL SELECT [a.item, b.item] FROM members a JOIN members b USING (basket) WHERE a.item < b.item
          UNION ALL SELECT [a.item, b.item, c.item] FROM members a JOIN members b USING (basket)
                    JOIN members c USING (basket) WHERE a.item < b.item AND b.item < c.item)
    GROUP BY items HAVING count(*) >= 5 AND 500 * count(*) >= (SELECT count(*) FROM all_baskets)),
rules AS (SELECT *, unnest(items) AS consequent FROM sets WHERE len(items) > 1)
SELECT array_to_string(others.items, ',') AS antecedent, consequent, rules.baskets,
       rules.baskets / others.baskets AS confidence,
       confidence / (single.baskets / (SELECT count(*) FROM all_baskets)) AS lift
FROM rules
JOIN sets others ON others.items = [item FOR item IN rules.items IF item <> consequent]
JOIN sets single ON single.items = [consequent]
WHERE confidence >= 0.25
"""


def city_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most clicked products per user city, with product names and click shares."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("user_visit_action", "user_info", "product_info")
    )
    return products.get_top_products_by_city(*tables)


CITY_TOP_PRODUCTS_SQL = """
SELECT city, row_number() OVER (PARTITION BY city ORDER BY click_count DESC, product_id)::INT AS position,
       product_id, product_name, click_count, click_count / sum(click_count) OVER (PARTITION BY city) AS city_share
FROM (SELECT city, click_product_id AS product_id, count(*) AS click_count
      FROM user_visit_action JOIN user_info USING (user_id)
      WHERE city <> '' AND click_product_id IS NOT NULL GROUP BY ALL)
LEFT JOIN product_info USING (product_id)
QUALIFY position <= 10
"""


def product_task_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by clicks, orders and payments in each product task's date range."""
    actions = read_table(spark, data_dir, "user_visit_action")
    product_info = read_table(spark, data_dir, "product_info")
    tasks = load_valid_tasks(read_table(spark, data_dir, "analysis_task"), "product")
    return products.get_top_products_by_task(actions, product_info, tasks)


PRODUCT_TASK_RANKING_SQL = f"""
WITH {sql.TASK_ACTIONS_CTE},
counts AS ({sql.item_counts("task_actions", "task_id, task_type,", "product")})
SELECT task_id, row_number() OVER (
           PARTITION BY task_id ORDER BY click_count DESC, order_count DESC, pay_count DESC, product_id
       )::INT AS position,
       product_id, product_name, click_count, order_count, pay_count
FROM counts LEFT JOIN product_info USING (product_id) WHERE task_type = 'product' QUALIFY position <= 10
"""


def product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each product's JSON attributes into typed columns."""
    return products.flatten_attributes(read_table(spark, data_dir, "product_info"))


PRODUCT_ATTRIBUTES_SQL = """
WITH documents AS (
    SELECT product_id,
           coalesce(try_cast(extend_info AS JSON), try_cast(replace(extend_info, '''', '"') AS JSON)) AS doc
    FROM product_info),
lists AS (
    SELECT product_id,
           CASE WHEN json_type(doc) = 'OBJECT' THEN [doc]
                WHEN list_distinct(json_type(doc, '$[*]')) = ['OBJECT'] THEN json_extract(doc, '$[*]')
                ELSE [NULL] END AS objects
    FROM documents)
SELECT product_id, (place - 1)::INT AS position, object IS NOT NULL AS readable,
       try_cast(regexp_extract(object ->> 'product_status', '^[+-]?[0-9]+$') AS INT) AS product_status,
       if(json_type(object, 'brand') IN ('OBJECT', 'ARRAY'), NULL, object ->> 'brand') AS brand,
       try_cast(regexp_extract(object ->> 'price', '^[0-9.eE+-]+$') AS DOUBLE) AS price
FROM (SELECT product_id, unnest(objects) AS object, generate_subscripts(objects, 1) AS place FROM lists)
"""


def daily_sales_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily ordered and paid units, their value and buyer counts by brand and product status."""
    actions = read_table(spark, data_dir, "user_visit_action")
    product_info = read_table(spark, data_dir, "product_info")
    output_path = f"{output_dir or new_shared_path(spark, 'sales')}/daily_sales"
    return overwrite_partitions(
        materialize(sales.compute_daily_sales(actions, product_info)),
        output_path,
        actions.select("date"),
    )


DAILY_SALES_JOB_SQL = f"""
WITH purchases AS (SELECT DISTINCT * FROM user_visit_action),
units AS (
    SELECT date, user_id, false AS paid, unnest({sql.ids("order_product_ids")}) AS product_id FROM purchases
    UNION ALL SELECT date, user_id, true, unnest({sql.ids("pay_product_ids")}) FROM purchases),
catalogue AS (
    SELECT * REPLACE (if(isfinite(price), price, NULL) AS price) FROM ({PRODUCT_ATTRIBUTES_SQL}) WHERE position = 0)
SELECT date, brand, product_status, count(*) FILTER (NOT paid) AS ordered_units, count(*) FILTER (paid) AS paid_units,
       coalesce(sum(price) FILTER (NOT paid), 0) AS ordered_value, coalesce(sum(price) FILTER (paid), 0) AS paid_value,
       count(*) FILTER (paid AND price IS NULL) AS unpriced_units, count(DISTINCT user_id) FILTER (paid) AS buyers
FROM units LEFT JOIN catalogue USING (product_id) GROUP BY date, brand, product_status
"""

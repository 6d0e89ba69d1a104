"""Streaming jobs, each run by replaying its source table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators.sessions import SESSION_SCHEMA
from sessionlens.queries import shared_sql as sql
from sessionlens.queries.sessions import SESSION_COUNTERS_SQL
from sessionlens.sources.folders import new_shared_path
from sessionlens.sources.tables import read_table
from sessionlens.streaming.balances import AccountBalances
from sessionlens.streaming.clicks import (
    CitySlidingClicks,
    ClickBlocklist,
    DailyTopCategories,
)
from sessionlens.streaming.ingest import DistinctActions, LineIngest
from sessionlens.streaming.sessions import OrderPayments, SessionCounters, SessionRollup


def stream_action_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each collector log line exactly once, quarantine invalid lines and return per-file totals."""
    return LineIngest(
        spark, output_dir or new_shared_path(spark, "line-ingest")
    ).replay(data_dir)


STREAM_ACTION_INGEST_SQL = f"""
WITH {sql.LINES}
SELECT file_name, count(*) FILTER (status = 'ok') AS loaded, count(*) FILTER (status <> 'ok') AS quarantined,
       count(DISTINCT session_id) AS sessions, max(logged_at) AS last_logged_at
FROM lines GROUP BY file_name
"""


def stream_distinct_actions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate actions that are delivered more than once."""
    return DistinctActions(
        spark, output_dir or new_shared_path(spark, "distinct-actions")
    ).replay(data_dir)


STREAM_DISTINCT_ACTIONS_SQL = "SELECT DISTINCT * FROM user_visit_action"


def stream_session_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update a session table as actions arrive."""
    return SessionRollup(
        spark, output_dir or new_shared_path(spark, "session-rollup")
    ).replay(data_dir)


STREAM_SESSION_ROLLUP_SQL = f"WITH {sql.SESSIONS_CTE} SELECT {', '.join(SESSION_SCHEMA)}, {sql.CLICK_CATEGORY_IDS_COLUMN} FROM sessions"


def stream_session_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the 16 session duration and depth counters."""
    return SessionCounters(
        spark, output_dir or new_shared_path(spark, "session-counters")
    ).replay(data_dir)


STREAM_SESSION_COUNTERS_SQL = SESSION_COUNTERS_SQL


def stream_top_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top 10 categories for each day."""
    return DailyTopCategories(
        spark, output_dir or new_shared_path(spark, "top-categories")
    ).replay(data_dir)


STREAM_TOP_CATEGORIES_SQL = f"""
SELECT date, row_number() OVER (PARTITION BY date ORDER BY {sql.CATEGORY_ORDER_BY})::INT AS position, * EXCLUDE (date)
FROM ({sql.item_counts("user_visit_action", "date,")}) QUALIFY position <= 10
"""


def stream_city_sliding_clicks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count clicks per user city in one-hour event-time windows that slide every 10 minutes."""
    users_df = read_table(spark, data_dir, "user_info")
    return CitySlidingClicks(
        spark, output_dir or new_shared_path(spark, "city-clicks"), users_df
    ).replay(data_dir)


STREAM_CITY_SLIDING_CLICKS_SQL = f"""
WITH {sql.ACTIONS_CTE}
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, city, count(*) AS click_count
FROM (SELECT city, time_bucket(INTERVAL 10 MINUTES, ts) - to_minutes(10 * unnest(range(6))) AS window_start
      FROM actions LEFT JOIN user_info USING (user_id) WHERE ts IS NOT NULL AND click_category_id IS NOT NULL)
GROUP BY ALL
"""


def stream_order_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match orders to payments in the same session within 30 minutes, keeping unpaid orders."""
    return OrderPayments(
        spark, output_dir or new_shared_path(spark, "order-payments")
    ).replay(data_dir)


STREAM_ORDER_PAYMENTS_SQL = (
    f"WITH {sql.settled_orders('session_id', 1800)} FROM settled"
)


def stream_click_blocklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a blocklist of users who click the same product at least 20 times in a day."""
    return ClickBlocklist(
        spark, output_dir or new_shared_path(spark, "blocklist")
    ).replay(data_dir)


STREAM_CLICK_BLOCKLIST_SQL = """
SELECT user_id, min(date) AS first_date, count(*) AS offences, max(clicks) AS max_clicks
FROM (SELECT user_id, date, click_product_id, count(*) AS clicks FROM user_visit_action
      WHERE user_id IS NOT NULL AND click_product_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 20)
GROUP BY user_id
"""


def stream_account_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each account's current balance from out-of-order ledger entries."""
    return AccountBalances(
        spark, output_dir or new_shared_path(spark, "balances")
    ).replay(data_dir)


STREAM_ACCOUNT_BALANCES_SQL = f"WITH {sql.ENTRIES_CTE} FROM balances"

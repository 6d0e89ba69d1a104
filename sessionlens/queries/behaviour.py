"""User behaviour queries: navigation, funnels, traffic patterns, searches, payments and retention."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import (
    funnel,
    orders,
    page_paths,
    pages,
    searches,
    traffic,
    users,
)
from sessionlens.operators.tasks import load_valid_tasks
from sessionlens.queries import shared_sql as sql
from sessionlens.sources.tables import read_table


def page_flow_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate at each step of every page task's target page flow."""
    tasks = load_valid_tasks(read_table(spark, data_dir, "analysis_task"), "page")
    return pages.compute_flow_conversion(
        read_table(spark, data_dir, "user_visit_action"), tasks
    )


PAGE_FLOW_CONVERSION_SQL = f"""
WITH {sql.TASK_ACTIONS_CTE},
views AS (
    SELECT task_id, page_id, lag(page_id) OVER (PARTITION BY task_id, session_id ORDER BY ts, page_id) AS came_from
    FROM task_actions WHERE task_type = 'page' AND session_id IS NOT NULL AND page_id IS NOT NULL AND ts IS NOT NULL),
steps AS (
    SELECT task_id, step::INT AS step, flow[step - 1] AS from_page, flow[step] AS to_page
    FROM (SELECT *, generate_subscripts(flow, 1) AS step
          FROM (SELECT task_id, {sql.ids("page_flow")} AS flow FROM tasks WHERE task_type = 'page'))),
counted AS (
    SELECT *, (SELECT count(*) FROM views
               WHERE views.task_id = steps.task_id AND page_id = to_page
                 AND (step = 1 OR came_from = from_page)) AS hits
    FROM steps)
SELECT *, hits / nullif(lag(hits) OVER (PARTITION BY task_id ORDER BY step), 0) AS conversion_rate FROM counted
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of page transitions and exits, and the mean time per transition."""
    return pages.compute_transition_stats(
        read_table(spark, data_dir, "user_visit_action")
    )


PAGE_TRANSITIONS_SQL = f"""
WITH {sql.ACTIONS_CTE},
steps AS (
    SELECT page_id AS from_page, lead(page_id) OVER visit AS to_page,
           date_diff('second', ts, lead(ts) OVER visit) AS seconds
    FROM actions WHERE session_id IS NOT NULL AND page_id IS NOT NULL AND ts IS NOT NULL
    WINDOW visit AS (PARTITION BY session_id ORDER BY ts, page_id))
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share,
       avg(seconds) AS mean_seconds
FROM steps GROUP BY from_page, to_page
"""


def frequent_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent page paths of any length, as candidate flows for page tasks."""
    return page_paths.find_frequent_paths(
        read_table(spark, data_dir, "user_visit_action")
    )


FREQUENT_PAGE_PATHS_SQL = f"""
WITH RECURSIVE {sql.ACTIONS_CTE},
visits AS MATERIALIZED (
    SELECT session_id, page_id, row_number() OVER (PARTITION BY session_id ORDER BY ts, page_id) AS place
    FROM (FROM actions WHERE session_id IS NOT NULL AND page_id IS NOT NULL AND ts IS NOT NULL
          QUALIFY page_id IS DISTINCT FROM lag(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id))),
trails AS (SELECT count(DISTINCT session_id) AS total FROM visits),
walks(session_id, place, path, length) AS (
    SELECT session_id, place, page_id::VARCHAR, 1 FROM visits
    UNION ALL
    FROM (SELECT v.session_id, v.place, path || '>' || page_id AS longer, length + 1
          FROM walks w JOIN visits v ON v.session_id = w.session_id AND v.place = w.place + 1)
    QUALIFY count(DISTINCT session_id) OVER (PARTITION BY longer) >= 5)
SELECT path, length, count(DISTINCT session_id) AS sessions, sessions / any_value(total) AS share
FROM walks, trails WHERE length > 1 GROUP BY path, length HAVING sessions * 500 >= any_value(total)
"""


def landing_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounce rate and payment rate for each landing page."""
    return pages.summarize_landing_pages(
        read_table(spark, data_dir, "user_visit_action")
    )


LANDING_PAGE_OUTCOMES_SQL = f"""
WITH {sql.ACTIONS_CTE}
SELECT landing AS page_id, count(*) AS sessions, avg((pages = 1)::INT) AS bounce_rate, avg(paid::INT) AS payment_rate
FROM (SELECT first(page_id ORDER BY ts, page_id) FILTER (page_id IS NOT NULL AND ts IS NOT NULL) AS landing,
             count(DISTINCT page_id) AS pages, bool_or(len({sql.ids("pay_category_ids")}) > 0) AS paid
      FROM actions WHERE session_id IS NOT NULL GROUP BY session_id)
WHERE landing IS NOT NULL GROUP BY landing
"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day at each successive funnel stage: search, click, order and payment."""
    return funnel.compute_daily_funnel(read_table(spark, data_dir, "user_visit_action"))


def _funnel_stage_sql(previous_stage: str, condition: str) -> str:
    return f"""SELECT session_id, min(ts) AS since FROM actions JOIN {previous_stage} USING (session_id)
    WHERE ts >= {previous_stage}.since AND {condition} GROUP BY session_id"""


SESSION_FUNNEL_SQL = f"""
WITH {sql.ACTIONS_CTE},
started AS (SELECT session_id, min(ts) AS since FROM actions WHERE session_id IS NOT NULL GROUP BY session_id),
searches AS ({_funnel_stage_sql("started", "search_keyword <> ''")}),
clicks AS ({_funnel_stage_sql("searches", "click_category_id IS NOT NULL")}),
purchases AS ({_funnel_stage_sql("clicks", f"len({sql.ids('order_category_ids')}) > 0")}),
payments AS ({_funnel_stage_sql("purchases", f"len({sql.ids('pay_category_ids')}) > 0")})
SELECT started.since::DATE AS start_date, count(*) AS sessions, count(searches.since) AS searched,
       count(clicks.since) AS clicked, count(purchases.since) AS ordered, count(payments.since) AS paid
FROM started LEFT JOIN searches USING (session_id) LEFT JOIN clicks USING (session_id)
LEFT JOIN purchases USING (session_id) LEFT JOIN payments USING (session_id)
WHERE started.since IS NOT NULL GROUP BY ALL
"""


def inactivity_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's actions with a 30-minute inactivity timeout, regardless of the logged session ids."""
    return traffic.sessionize_visits(read_table(spark, data_dir, "user_visit_action"))


INACTIVITY_VISITS_SQL = f"""
WITH {sql.ACTIONS_CTE},
marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 1800 SECONDS, true) AS opens
    FROM actions WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT user_id, visit_no, min(ts) AS start_time, max(ts) AS end_time, count(*) AS actions,
       count(DISTINCT session_id) AS logged_sessions
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit_no FROM marked)
GROUP BY user_id, visit_no
"""


def peak_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per hour."""
    return traffic.compute_hourly_peak_concurrency(
        read_table(spark, data_dir, "user_visit_action")
    )


PEAK_OPEN_SESSIONS_SQL = f"""
WITH {sql.SESSIONS_CTE},
moments AS (
    SELECT moment, count(*) AS open, count(*) FILTER (start_time = moment) AS started
    FROM (SELECT DISTINCT start_time AS moment FROM sessions) JOIN sessions ON moment BETWEEN start_time AND end_time
    GROUP BY moment)
SELECT date_trunc('hour', moment) AS hour_start, sum(started)::BIGINT AS started, max(open) AS peak_open,
       first(moment ORDER BY open DESC, moment) AS peak_time
FROM moments GROUP BY hour_start
"""


def robot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely bot sessions: those with 20 or more distinct actions within a minute."""
    return traffic.detect_bot_sessions(read_table(spark, data_dir, "user_visit_action"))


ROBOT_SESSIONS_SQL = f"""
WITH {sql.ACTIONS_CTE},
bursts AS (
    SELECT *, count(*) OVER (
               PARTITION BY session_id ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) AS burst
    FROM (SELECT DISTINCT * FROM actions WHERE session_id IS NOT NULL AND ts IS NOT NULL))
SELECT session_id, min(user_id) AS user_id, count(*) AS actions, max(burst) AS peak_actions,
       first(ts ORDER BY burst DESC, ts) AS peak_start
FROM bursts GROUP BY session_id HAVING max(burst) >= 20
"""


def daily_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten search keywords by distinct session count."""
    return searches.daily_top_keywords(read_table(spark, data_dir, "user_visit_action"))


DAILY_TOP_KEYWORDS_SQL = """
SELECT date, row_number() OVER (PARTITION BY date ORDER BY sessions DESC, searches DESC, keyword)::INT AS position,
       keyword, sessions, searches
FROM (SELECT date,
             translate(trim(search_keyword, ' '),
                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS keyword,
             count(DISTINCT session_id) AS sessions, count(*) AS searches
      FROM user_visit_action WHERE keyword <> '' GROUP BY ALL)
QUALIFY position <= 10
"""


def search_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to the latest preceding search in its session, and aggregate by keyword and category."""
    return searches.attribute_clicks(read_table(spark, data_dir, "user_visit_action"))


SEARCH_CLICK_ATTRIBUTION_SQL = f"""
WITH {sql.ACTIONS_CTE},
timed AS (SELECT * FROM actions WHERE session_id IS NOT NULL AND ts IS NOT NULL),
searches AS (SELECT session_id, ts, min(search_keyword) AS keyword FROM timed WHERE search_keyword <> '' GROUP BY ALL)
SELECT keyword, click_category_id AS category_id, count(*) AS click_count,
       count(DISTINCT clicks.session_id) AS sessions, avg(date_diff('second', searches.ts, clicks.ts)) AS mean_delay
FROM timed clicks ASOF LEFT JOIN searches ON clicks.session_id = searches.session_id AND clicks.ts >= searches.ts
WHERE click_category_id IS NOT NULL GROUP BY ALL
"""


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders per product with no payment from the same user within 24 hours."""
    return orders.summarize_unpaid_by_product(
        read_table(spark, data_dir, "user_visit_action")
    )


UNPAID_ORDERS_SQL = f"""
WITH {sql.settled_orders("user_id", 86400)}
SELECT product_id, count(*) AS order_count, count(*) - count(pay_time) AS unpaid_count,
       avg(date_diff('second', order_time, pay_time)) AS mean_seconds_to_pay
FROM settled GROUP BY product_id
"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention rates for user cohorts defined by first-seen date."""
    return users.compute_retention(read_table(spark, data_dir, "user_visit_action"))


_ACTIVE_DAYS = f"""{sql.ACTIONS_CTE},
active AS (SELECT DISTINCT user_id, ts::DATE AS day FROM actions WHERE user_id IS NOT NULL AND ts IS NOT NULL)"""

USER_RETENTION_SQL = f"""
WITH {_ACTIVE_DAYS},
firsts AS (SELECT user_id, min(day) AS first_day FROM active GROUP BY user_id)
SELECT first_day, (day - first_day)::INT AS day_offset, cohort_users, count(*) AS active_users,
       count(*) / cohort_users AS retention
FROM active JOIN firsts USING (user_id)
JOIN (SELECT first_day, count(*) AS cohort_users FROM firsts GROUP BY first_day) USING (first_day)
GROUP BY first_day, day_offset, cohort_users
"""


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each registered user's activity, payments, recency, longest daily streak and most clicked category."""
    actions = read_table(spark, data_dir, "user_visit_action")
    return users.build_activity_profile(
        actions, read_table(spark, data_dir, "user_info")
    )


USER_ACTIVITY_PROFILE_SQL = f"""
WITH {_ACTIVE_DAYS},
streaks AS (
    SELECT user_id, count(*) AS days
    FROM (SELECT user_id, day - row_number() OVER (PARTITION BY user_id ORDER BY day)::INT AS run FROM active)
    GROUP BY user_id, run),
favourites AS (
    SELECT user_id, first(click_category_id ORDER BY clicks DESC, click_category_id) AS favourite
    FROM (SELECT user_id, click_category_id, count(*) AS clicks FROM actions
          WHERE click_category_id IS NOT NULL GROUP BY ALL)
    GROUP BY user_id)
SELECT user_id, count(date) AS actions, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (len({sql.ids("pay_category_ids")}) > 0) AS payments, max(ts) AS last_seen,
       count(DISTINCT ts::DATE) AS active_days,
       (SELECT coalesce(max(days), 0) FROM streaks WHERE streaks.user_id = user_info.user_id) AS longest_streak,
       any_value(favourite) AS favourite_category
FROM user_info LEFT JOIN actions USING (user_id) LEFT JOIN favourites USING (user_id) GROUP BY user_id
"""

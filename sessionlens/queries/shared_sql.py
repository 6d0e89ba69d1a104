"""DuckDB SQL fragments shared by multiple queries."""

from sessionlens.functions.buckets import Bucket


def ids(column: str) -> str:
    """Return SQL that parses a comma-separated column into a non-null list of IDs."""
    entries = f"string_split(coalesce({column}, ''), ',')"
    return f"[entry::BIGINT FOR entry IN {entries} IF regexp_full_match(entry, '[0-9]{{1,18}}')]"


def bucket_count(bucket: Bucket) -> str:
    upper_bound = f" AND {bucket.measure} <= {bucket.high}" if bucket.high else ""
    return f"count(*) FILTER ({bucket.measure} >= {bucket.low}{upper_bound})"


def item_counts(table: str, group_by: str = "", item: str = "category") -> str:
    """Return SQL that counts clicks, orders and payments per category or product.

    ``group_by`` lists additional grouping keys and must end with a comma.
    """
    return f"""
    SELECT {group_by} {item}_id,
           count(*) FILTER (kind = 'click') AS click_count,
           count(*) FILTER (kind = 'order') AS order_count,
           count(*) FILTER (kind = 'pay') AS pay_count
    FROM (SELECT {group_by} click_{item}_id AS {item}_id, 'click' AS kind FROM {table}
          UNION ALL SELECT {group_by} unnest({ids(f"order_{item}_ids")}), 'order' FROM {table}
          UNION ALL SELECT {group_by} unnest({ids(f"pay_{item}_ids")}), 'pay' FROM {table})
    WHERE {item}_id IS NOT NULL
    GROUP BY ALL"""


def sample(sessions_table: str, task_expr: str = "0") -> str:
    """Return the ``quotas`` and ``drawn`` CTEs for a stratified sample (size 100, seed 0) per ``task_expr`` value."""
    return f"""
starts AS (
    SELECT *, {task_expr} AS scope, start_time::DATE AS start_date, hour(start_time)::INT AS start_hour
    FROM {sessions_table} WHERE start_time IS NOT NULL),
quotas AS (
    SELECT *, least(sessions, sessions * per_day // day_sessions) AS quota
    FROM (SELECT scope, start_date, start_hour, count(*) AS sessions FROM starts GROUP BY ALL)
    JOIN (SELECT scope, start_date, count(*) AS day_sessions FROM starts GROUP BY ALL) USING (scope, start_date)
    JOIN (SELECT scope, 100 // count(DISTINCT start_date) AS per_day FROM starts GROUP BY ALL) USING (scope)),
drawn AS (
    SELECT *, row_number() OVER (
               PARTITION BY scope, start_date, start_hour ORDER BY md5('0:' || session_id))::INT AS slot
    FROM starts JOIN quotas USING (scope, start_date, start_hour)
    QUALIFY slot <= quota)"""


def settled_orders(owner_column: str, deadline_seconds: int) -> str:
    """Return the ``settled`` CTE: each order with its owner's first payment for the product within the deadline."""

    def build_events_sql(ids_column: str, time_alias: str) -> str:
        return f"""SELECT DISTINCT {owner_column}, unnest({ids(ids_column)}) AS product_id, ts AS {time_alias}
    FROM actions WHERE {owner_column} IS NOT NULL AND ts IS NOT NULL"""

    return f"""{ACTIONS_CTE},
placed AS ({build_events_sql("order_product_ids", "order_time")}),
payments AS ({build_events_sql("pay_product_ids", "paid")}),
settled AS (
    SELECT {owner_column}, product_id, order_time,
           min(paid) FILTER (date_diff('second', order_time, paid) BETWEEN 0 AND {deadline_seconds}) AS pay_time
    FROM placed LEFT JOIN payments USING ({owner_column}, product_id) GROUP BY ALL)"""


CATEGORY_ORDER_BY = "click_count DESC, order_count DESC, pay_count DESC, category_id"

SESSION_SUMMARY_COLUMNS = """
           min(user_id) AS user_id, min(ts) AS start_time, max(ts) AS end_time,
           date_diff('second', min(ts), max(ts)) AS visit_length, count(*) AS step_length,
           list_sort(list_distinct(list(nullif(search_keyword, '')))) AS searched,
           list_sort(list_distinct(list(click_category_id))) AS clicked"""

SEARCH_KEYWORDS_COLUMN = (
    "coalesce(array_to_string(searched, ','), '') AS search_keywords"
)
CLICK_CATEGORY_IDS_COLUMN = (
    "coalesce(array_to_string(clicked, ','), '') AS click_category_ids"
)

ACTIONS_CTE = r"""
actions AS (
    SELECT *, CASE WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d \d\d?:\d\d:\d\d') AND action_time > '0001'
                   THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM user_visit_action)"""

SESSIONS_CTE = f"""{ACTIONS_CTE},
sessions AS (
    SELECT session_id, {SESSION_SUMMARY_COLUMNS},
           min(date) AS first_date, max(date) AS last_date,
           bool_or(len({ids("pay_category_ids")}) > 0) AS paid
    FROM actions WHERE session_id IS NOT NULL GROUP BY session_id)"""

TASKS_CTE = """
task_json AS (
    SELECT *, coalesce(try_cast(task_param AS JSON), try_cast(replace(task_param, '''', '"') AS JSON)) AS doc
    FROM analysis_task),
tasks AS (
    SELECT task_id, task_type,
           nullif(doc ->> '$.startDate[0]', '') AS start_date,
           nullif(doc ->> '$.endDate[0]', '') AS end_date,
           try_cast(regexp_extract(doc ->> '$.startAge[0]', '^[+-]?[0-9]+$') AS BIGINT) AS start_age,
           try_cast(regexp_extract(doc ->> '$.endAge[0]', '^[+-]?[0-9]+$') AS BIGINT) AS end_age,
           nullif(doc ->> '$.sex[0]', '') AS wanted_sex,
           string_split(nullif(doc ->> '$.professionals[0]', ''), ',') AS professionals,
           string_split(nullif(doc ->> '$.cities[0]', ''), ',') AS cities,
           string_split(nullif(doc ->> '$.keywords[0]', ''), ',') AS keywords,
           string_split(nullif(doc ->> '$.categoryIds[0]', ''), ',') AS category_ids,
           doc ->> '$.targetPageFlow[0]' AS page_flow
    FROM task_json
    WHERE json_type(doc) = 'OBJECT' AND list_has_all(['ARRAY', 'NULL'], json_type(doc, '$.*')))"""

TASK_ACTIONS_CTE = f"""{ACTIONS_CTE}, {TASKS_CTE},
task_actions AS (
    SELECT task_id, task_type, actions.*
    FROM tasks JOIN actions ON coalesce(date >= start_date, true) AND coalesce(date <= end_date, true))"""

COHORTS_CTE = f"""{TASK_ACTIONS_CTE},
first_task AS (SELECT min(task_id) AS task_id FROM tasks WHERE task_type = 'session'),
task_sessions AS (
    SELECT task_id, session_id, {SESSION_SUMMARY_COLUMNS}
    FROM task_actions WHERE task_type = 'session' AND session_id IS NOT NULL GROUP BY task_id, session_id),
judged AS (
    SELECT task_sessions.*, age, professional, city, sex,
           start_age IS NULL OR end_age IS NULL OR age BETWEEN start_age AND end_age AS pass_age,
           wanted_sex IS NULL OR sex = wanted_sex AS pass_sex,
           professionals IS NULL OR list_contains(professionals, nullif(professional, '')) AS pass_professional,
           cities IS NULL OR list_contains(cities, nullif(city, '')) AS pass_city,
           keywords IS NULL OR list_has_any(keywords, searched) AS pass_keywords,
           category_ids IS NULL OR list_has_any(category_ids, clicked::VARCHAR[]) AS pass_categories
    FROM task_sessions JOIN tasks USING (task_id) JOIN user_info USING (user_id)),
cohorts AS (
    SELECT * FROM judged
    WHERE pass_age AND pass_sex AND pass_professional AND pass_city AND pass_keywords AND pass_categories),
cohort_actions AS (SELECT * FROM task_actions SEMI JOIN cohorts USING (task_id, session_id))"""

RANKINGS_CTE = f"""{COHORTS_CTE},
top_categories AS (
    SELECT task_id, row_number() OVER (PARTITION BY task_id ORDER BY {CATEGORY_ORDER_BY})::INT AS position,
           category_id, click_count, order_count, pay_count
    FROM ({item_counts("cohort_actions", "task_id,")})
    QUALIFY position <= 10),
top_sessions AS (
    SELECT task_id, category_id,
           row_number() OVER (
               PARTITION BY task_id, category_id ORDER BY click_count DESC, session_id)::INT AS position,
           session_id, click_count
    FROM (SELECT task_id, click_category_id AS category_id, session_id, count(*) AS click_count
          FROM cohort_actions GROUP BY ALL)
    SEMI JOIN top_categories USING (task_id, category_id)
    QUALIFY position <= 10)"""

LINES = r"""
split_lines AS (
    SELECT DISTINCT *, [nullif(field, 'null') FOR field IN string_split(line, chr(1))] AS f FROM action_log_lines),
judged_lines AS (
    SELECT *, CASE WHEN len(f) <> 13 THEN 'field_count'
                   WHEN NOT coalesce(regexp_full_match(f[1], '\d{4}-\d\d-\d\d') AND f[1] > '0001', false)
                        OR try_strptime(f[1], '%Y-%m-%d') IS NULL THEN 'bad_date'
                   WHEN NOT list_bool_and([regexp_full_match(coalesce(id, ''), '\d{0,18}')
                                           FOR id IN [f[2], f[4], f[7], f[8]]]) THEN 'bad_number'
                   ELSE 'ok' END AS status,
              CASE WHEN status = 'ok' THEN f END AS a
    FROM split_lines),
lines AS (
    SELECT file_name, line_no, logged_at, status,
           a[1] AS date, try_cast(a[2] AS BIGINT) AS user_id, a[3] AS session_id,
           try_cast(a[4] AS BIGINT) AS page_id, a[5] AS action_time, a[6] AS search_keyword,
           try_cast(a[7] AS BIGINT) AS click_category_id, try_cast(a[8] AS BIGINT) AS click_product_id,
           a[9] AS order_category_ids, a[10] AS order_product_ids,
           a[11] AS pay_category_ids, a[12] AS pay_product_ids
    FROM judged_lines)"""

ENTRIES_CTE = r"""
entries AS (
    SELECT org_no, hqckzh, try_strptime(hxjyrq, '%Y%m%d')::DATE AS txn_date, try_cast(hxjysj AS INT) AS txn_time,
           jdbz, jyje, zhye
    FROM ledger_entry
    WHERE COLUMNS(*) IS NOT NULL AND jdbz IN ('贷', '借') AND regexp_full_match(hxjysj, '\d{1,6}')
      AND regexp_full_match(hxjyrq, '\d{8}') AND hxjyrq > '0001' AND try_strptime(hxjyrq, '%Y%m%d') IS NOT NULL),
sequenced AS (
    SELECT org_no, hqckzh,
           row_number() OVER (PARTITION BY org_no, hqckzh
               ORDER BY txn_date, txn_time, jdbz = '贷', if(jdbz = '贷', zhye, -zhye), jyje) AS position,
           txn_date, txn_time, jdbz, jyje, zhye
    FROM entries),
balances AS (
    SELECT org_no, hqckzh, zhye AS balance, txn_date, txn_time, position AS entries
    FROM sequenced QUALIFY position = max(position) OVER (PARTITION BY org_no, hqckzh))"""

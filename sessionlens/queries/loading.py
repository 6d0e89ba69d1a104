"""Queries for loading, cleaning, auditing and exporting the action log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sessionlens.functions.charsets import UTF_8
from sessionlens.functions.id_lists import join_with_commas
from sessionlens.jobs.action_load import LineLoader, Quarantine, action_table, backfill
from sessionlens.jobs.text_export import TextExport
from sessionlens.operators import actions, quality
from sessionlens.plans.unions import union_by_name
from sessionlens.queries import shared_sql as sql
from sessionlens.sources.folders import new_shared_path
from sessionlens.sources.schemas import ACTION_SCHEMA, INPUT_SCHEMAS
from sessionlens.sources.tables import (
    register_and_read_tables,
    get_or_create_database,
    read_table,
    write_table,
)

ENRICHED_VIEW = "enriched_actions"
SHOP_TABLES = ("user_visit_action", "user_info", "product_info")

_ACTION_COLUMNS = ", ".join(ACTION_SCHEMA)


def action_user_enrich_job(
    spark: SparkSession, data_dir: str, view: str = ENRICHED_VIEW
) -> DataFrame:
    """Enrich actions with the user's login name and age, and register the result as a temporary view."""
    enriched = actions.with_login_and_age(
        *register_and_read_tables(spark, data_dir, "user_visit_action", "user_info")
    )
    enriched.createOrReplaceTempView(view)
    return spark.table(view)


ACTION_USER_ENRICH_JOB_SQL = """
SELECT user_id AS userid, username, age, date, action_time FROM user_visit_action JOIN user_info USING (user_id)
"""


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the enriched view with Spark SQL for each date's action count, distinct users and mean age."""
    action_user_enrich_job(spark, data_dir)
    return spark.sql(
        """
        SELECT date, count(*) AS actions, count(DISTINCT userid) AS users, avg(age) AS mean_age
        FROM IDENTIFIER(:view) GROUP BY date
        """,
        args={"view": ENRICHED_VIEW},
    )


SQL_OVER_VIEW_SQL = """
SELECT date, count(*) AS actions, count(DISTINCT user_id) AS users, avg(age) AS mean_age
FROM user_visit_action JOIN user_info USING (user_id) GROUP BY date
"""


def action_log_load_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load raw log lines into a date-partitioned catalog table, quarantine invalid lines, and return both sets."""
    table = table or f"{get_or_create_database(spark, data_dir)}.loaded_actions"
    loader = LineLoader(
        spark, output_dir or new_shared_path(spark, "action-load"), table
    )
    loader.load(read_table(spark, data_dir, "action_log_lines"))
    return loader.outcomes().drop("logged_at")


ACTION_LOG_LOAD_JOB_SQL = f"WITH {sql.LINES} SELECT * EXCLUDE (logged_at) FROM lines"


def action_backfill_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving and replayed log lines into a date-partitioned copy of the action table."""
    base_dir = output_dir or new_shared_path(spark, "backfill")
    target = action_table(spark, f"{base_dir}/merged_actions")
    target.initialize(read_table(spark, data_dir, "user_visit_action"))
    return backfill(
        read_table(spark, data_dir, "action_log_lines"),
        target,
        Quarantine(spark, f"{base_dir}/quarantine"),
    )


ACTION_BACKFILL_MERGE_SQL = f"""
WITH {sql.LINES},
accepted AS (SELECT {_ACTION_COLUMNS} FROM lines WHERE status = 'ok'),
counted AS (
    SELECT date, 'old' AS kind FROM user_visit_action
    UNION ALL SELECT date, 'new' FROM (FROM accepted EXCEPT FROM user_visit_action)
    UNION ALL SELECT date, 'present' FROM (FROM accepted INTERSECT FROM user_visit_action))
SELECT date, count(*) FILTER (kind = 'old') AS rows_before, count(*) FILTER (kind = 'new') AS inserted,
       count(*) FILTER (kind = 'present') AS already_present, count(*) FILTER (kind <> 'present') AS rows_after
FROM counted GROUP BY date
"""


def normalize_actions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write normalized actions to a date-partitioned table and return it with ID arrays as comma-separated strings."""
    table_path = f"{output_dir or new_shared_path(spark, 'normalize')}/clean_actions"
    normalized = write_table(
        actions.normalize(read_table(spark, data_dir, "user_visit_action")),
        table_path,
        "date",
    )
    return normalized.withColumns(
        {name: join_with_commas(col(name)) for name in actions.ID_LIST_COLUMNS}
    )


NORMALIZE_ACTIONS_SQL = f"""
WITH {sql.ACTIONS_CTE}
SELECT date, user_id, session_id, page_id, ts AS action_ts, strftime(ts, '%Y-%m-%d_%H') AS date_hour,
       nullif(search_keyword, '') AS search_keyword, click_category_id, click_product_id,
       {", ".join(f"nullif(array_to_string({sql.ids(name)}, ','), '') AS {name}" for name in actions.ID_LIST_COLUMNS)}
FROM actions
"""


def action_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late-arriving, unparseable and orphaned rows per log date."""
    return quality.audit(*(read_table(spark, data_dir, name) for name in SHOP_TABLES))


ACTION_QUALITY_AUDIT_SQL = f"""
WITH {sql.ACTIONS_CTE}
SELECT date, count(*) AS total_rows, count(*) - count(DISTINCT ({_ACTION_COLUMNS})) AS extra_copies,
       count(*) - count(session_id) AS no_session, count(*) - count(user_id) AS no_user,
       count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user,
       count(click_product_id) FILTER (click_product_id NOT IN (SELECT product_id FROM product_info))
           AS unknown_product,
       count(*) - count(ts) AS bad_time, count(*) FILTER (ts::DATE < date::DATE) AS late_rows,
       count(*) FILTER (list_bool_or([NOT regexp_full_match(entry, '[0-9]{{0,18}}')
           FOR entry IN string_split(concat_ws(',', {", ".join(actions.ID_LIST_COLUMNS)}), ',')])) AS bad_list
FROM actions GROUP BY date
"""


def delimited_text_export_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    append: bool = False,
    charset: str = UTF_8,
) -> DataFrame:
    """Export the action, user and product tables as delimited text, and return all lines in the output directories."""
    export = TextExport(
        spark, output_dir or new_shared_path(spark, "text-export"), charset
    )
    export.write(
        {name: read_table(spark, data_dir, name) for name in SHOP_TABLES}, append
    )
    return union_by_name(
        export.lines(name).select(lit(name).alias("source_table"), "line")
        for name in SHOP_TABLES
    )


def _writable_sql(table: str) -> str:
    return f"FROM {table} WHERE NOT regexp_matches(concat({', '.join(INPUT_SCHEMAS[table])}), '[\\x01\\r\\n]')"


DELIMITED_TEXT_EXPORT_JOB_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table,
           concat_ws(chr(1), {", ".join(f"coalesce({name}::VARCHAR, 'null')" for name in INPUT_SCHEMAS[table])}) AS line
    {_writable_sql(table)}""" for table in SHOP_TABLES)


def delimited_text_io(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    charset: str = UTF_8,
) -> DataFrame:
    """Export the action table as delimited text and read it back as typed rows."""
    export = TextExport(
        spark, output_dir or new_shared_path(spark, "text-export"), charset
    )
    export.write(
        {"user_visit_action": read_table(spark, data_dir, "user_visit_action")}
    )
    return export.read("user_visit_action")


DELIMITED_TEXT_IO_SQL = f"""
SELECT {", ".join(f"nullif({name}, 'null') AS {name}" if kind == "string" else name for name, kind in ACTION_SCHEMA.items())}
{_writable_sql("user_visit_action")}
"""

"""Session analysis jobs that write the five result tables for stored tasks.

Except for the queue job, each job processes the session task with the lowest id among those with valid parameters.
Each job returns the results it wrote.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sessionlens.functions.buckets import BUCKETS
from sessionlens.jobs.session_analysis import (
    AnalysisOptions,
    SessionAnalysis,
    ranking_report,
    task_totals,
)
from sessionlens.jobs.task_queue import TaskQueue, status_table, get_unfinished_tasks
from sessionlens.operators import categories, sampling
from sessionlens.operators.tasks import load_valid_tasks
from sessionlens.queries import shared_sql as sql
from sessionlens.sources.folders import new_shared_path
from sessionlens.sources.results import ParquetResults
from sessionlens.sources.schemas import RESULT_SCHEMAS
from sessionlens.sources.tables import register_and_read_tables, read_table


def session_analysis_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all five result tables and return the top categories with their top sessions."""
    return ranking_report(
        *_analyse_first_task(spark, data_dir, output_dir, RESULT_SCHEMAS)
    )


SESSION_ANALYSIS_JOB_SQL = f"""
WITH {sql.RANKINGS_CTE}, {sql.sample("cohorts", "task_id")}
SELECT task_id,
       (SELECT count(*) FROM cohorts WHERE cohorts.task_id = c.task_id) AS session_count,
       (SELECT count(*) FROM drawn WHERE drawn.task_id = c.task_id) AS sampled_sessions,
       category_id, c.click_count, order_count, pay_count, session_id, s.click_count AS session_clicks
FROM top_categories c JOIN first_task USING (task_id) LEFT JOIN top_sessions s USING (task_id, category_id)
"""


def session_aggr_stat_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cohort's session count and its distribution across nine duration and six depth buckets."""
    return _write_result_table(spark, data_dir, output_dir, "session_aggr_stat")


_RATIOS = ", ".join(
    f"(200 * {sql.bucket_count(bucket)} + count(session_id)) // nullif(2 * count(session_id), 0) / 100"
    f" AS {bucket.ratio_column}"
    for bucket in BUCKETS
)
SESSION_AGGR_STAT_JOB_SQL = f"""
WITH {sql.COHORTS_CTE}
SELECT task_id, count(session_id) AS session_count, {_RATIOS}
FROM first_task LEFT JOIN cohorts USING (task_id) WHERE task_id IS NOT NULL GROUP BY task_id
"""


def session_random_extract_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample_size: int = sampling.SAMPLE_SIZE,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Write a stratified sample of the cohort, allocated evenly across days and proportionally across hours."""
    sample = _write_result_table(
        spark,
        data_dir,
        output_dir,
        "session_random_extract",
        AnalysisOptions(sample_size, seed),
    )
    sample_with_slots = sampling.shuffle_hours(sample, sample_size, seed)
    return sample_with_slots.select(
        "task_id", *sampling.STRATUM, "slot", *sample.columns[1:]
    )


SESSION_RANDOM_EXTRACT_JOB_SQL = f"""
WITH {sql.COHORTS_CTE}, {sql.sample("cohorts", "task_id")}
SELECT task_id, start_date, start_hour, slot, session_id, start_time, {sql.SEARCH_KEYWORDS_COLUMN}, {sql.CLICK_CATEGORY_IDS_COLUMN}
FROM drawn JOIN first_task USING (task_id)
"""


def top_categories_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cohort's top ten categories by clicks, orders and payments."""
    return categories.top_categories(
        _write_result_table(spark, data_dir, output_dir, "top10_category"),
        by=["task_id"],
    )


TOP_CATEGORIES_JOB_SQL = f"WITH {sql.RANKINGS_CTE} SELECT * FROM top_categories JOIN first_task USING (task_id)"


def top_sessions_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the top ten cohort sessions by click count for each of the top ten categories."""
    return categories.top_sessions(
        _write_result_table(spark, data_dir, output_dir, "top10_session"),
        by=["task_id"],
    )


TOP_SESSIONS_JOB_SQL = f"WITH {sql.RANKINGS_CTE} SELECT * FROM top_sessions JOIN first_task USING (task_id)"


def session_detail_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all actions of the sampled and top sessions, and return only the top sessions' actions."""
    store, task_ids = _analyse_first_task(
        spark, data_dir, output_dir, ["session_detail", "top10_session"]
    )
    detail = store.read("session_detail").filter(col("task_id").isin(task_ids))
    return detail.join(
        store.read("top10_session"), ["task_id", "session_id"], "left_semi"
    ).select(*detail.columns)


SESSION_DETAIL_JOB_SQL = f"""
WITH {sql.RANKINGS_CTE}
SELECT * EXCLUDE (task_type, date, ts)
FROM task_actions JOIN first_task USING (task_id) SEMI JOIN top_sessions USING (task_id, session_id)
"""


def session_task_queue_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all unfinished session tasks and return each task's outcome and result counts."""
    base_path = output_dir or new_shared_path(spark, "task-queue")
    submitted_tasks = read_table(spark, data_dir, "analysis_task")
    store = ParquetResults(spark, base_path)
    actions, users = register_and_read_tables(
        spark, data_dir, "user_visit_action", "user_info"
    )
    queue = TaskQueue(
        submitted_tasks,
        actions,
        users,
        store,
        status_table(spark, f"{base_path}/analysis_task"),
    )
    queue.run()
    outcomes = queue.statuses.read().join(
        get_unfinished_tasks(submitted_tasks), "task_id", "left_semi"
    )
    totals = task_totals(store).withColumn("outcome", lit("finished"))
    return outcomes.selectExpr("task_id", "task_status AS outcome").join(
        totals, ["task_id", "outcome"], "left"
    )


SESSION_TASK_QUEUE_JOB_SQL = f"""
WITH {sql.RANKINGS_CTE}, {sql.sample("cohorts", "task_id")},
totals AS (
    SELECT task_id,
           (SELECT count(*) FROM cohorts WHERE cohorts.task_id = tasks.task_id) AS session_count,
           (SELECT count(*) FROM drawn WHERE drawn.task_id = tasks.task_id) AS sampled_sessions,
           (SELECT count(*) FROM top_sessions WHERE top_sessions.task_id = tasks.task_id) AS top_session_rows,
           category_id AS top_category_id, click_count AS top_click_count
    FROM tasks LEFT JOIN (SELECT * FROM top_categories WHERE position = 1) USING (task_id))
SELECT task_id, if(session_count IS NULL, 'failed', 'finished') AS outcome, totals.* EXCLUDE (task_id)
FROM analysis_task LEFT JOIN totals USING (task_id)
WHERE task_type = 'session' AND task_status IS DISTINCT FROM 'finished'
"""


def _analyse_first_task(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    tables: Collection[str],
    options: AnalysisOptions = AnalysisOptions(),
) -> tuple[ParquetResults, list[int]]:
    tasks = load_valid_tasks(read_table(spark, data_dir, "analysis_task"), "session")[
        :1
    ]
    store = ParquetResults(
        spark, output_dir or new_shared_path(spark, "session-analysis")
    )
    if tasks:
        actions, users = register_and_read_tables(
            spark, data_dir, "user_visit_action", "user_info"
        )
        SessionAnalysis(actions, users, tasks, options).write(store, tables)
    return store, [task.task_id for task in tasks]


def _write_result_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: str,
    options: AnalysisOptions = AnalysisOptions(),
) -> DataFrame:
    store, task_ids = _analyse_first_task(spark, data_dir, output_dir, [table], options)
    return store.read(table).filter(col("task_id").isin(task_ids))

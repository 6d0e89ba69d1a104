"""Queries for session summaries, distributions and samples over the full action log."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from sessionlens.functions.buckets import BUCKETS
from sessionlens.jobs.session_table import DailySessionTable, write_session_table
from sessionlens.operators import sampling, segments, sessions
from sessionlens.plans.reuse import materialize
from sessionlens.queries import shared_sql as sql
from sessionlens.sources.folders import new_shared_path
from sessionlens.sources.tables import read_table

_SUMMARY = ", ".join(sessions.SESSION_SCHEMA)


def _histogram_sql(label: str, *measures: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{bucket.label}' AS {label}, {sql.bucket_count(bucket)} AS sessions FROM sessions"
        for bucket in BUCKETS
        if bucket.measure in measures
    )


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per session, including its search keywords and clicked categories."""
    return sessions.roll_up(read_table(spark, data_dir, "user_visit_action"))


SESSION_ROLLUP_SQL = f"WITH {sql.SESSIONS_CTE} SELECT {_SUMMARY}, {sql.SEARCH_KEYWORDS_COLUMN}, {sql.CLICK_CATEGORY_IDS_COLUMN} FROM sessions"


def sessions_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions of known users, enriched with age, occupation, city and sex."""
    return sessions.with_users(
        _load_session_summaries(spark, data_dir),
        read_table(spark, data_dir, "user_info"),
    )


SESSIONS_WITH_USERS_SQL = f"""
WITH {sql.SESSIONS_CTE}
SELECT user_id, session_id, start_time, end_time, visit_length, step_length, age, professional, city, sex
FROM sessions JOIN user_info USING (user_id)
"""


def visit_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions in each of nine duration buckets."""
    return sessions.compute_histogram(
        _load_session_summaries(spark, data_dir), "visit_length"
    )


VISIT_LENGTH_HISTOGRAM_SQL = (
    f"WITH {sql.SESSIONS_CTE} {_histogram_sql('bucket', 'visit_length')}"
)


def step_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions in each of six depth buckets."""
    return sessions.compute_histogram(
        _load_session_summaries(spark, data_dir), "step_length"
    )


STEP_LENGTH_HISTOGRAM_SQL = (
    f"WITH {sql.SESSIONS_CTE} {_histogram_sql('bucket', 'step_length')}"
)


def session_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the session table and return its 16 counters: the total and one per duration or depth bucket."""
    table_path = f"{output_dir or new_shared_path(spark, 'session-table')}/sessions"
    metrics = write_session_table(
        read_table(spark, data_dir, "user_visit_action"), table_path
    )
    counter_columns = (
        lit(count).cast("bigint").alias(counter) for counter, count in metrics.items()
    )
    return (
        spark.range(1, numPartitions=1)
        .select(*counter_columns)
        .unpivot([], None, "counter", "sessions")
    )


SESSION_COUNTERS_SQL = f"""
WITH {sql.SESSIONS_CTE} {_histogram_sql("counter", "visit_length", "step_length")}
UNION ALL SELECT 'session_count', count(*) FROM sessions
"""


def session_table_daily_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the session table without the latest date, upsert that date, and return sessions with their change type."""
    actions = read_table(spark, data_dir, "user_visit_action")
    table = DailySessionTable(
        spark,
        f"{output_dir or new_shared_path(spark, 'daily-sessions')}/daily_sessions",
    )
    if latest_date := actions.select(F.max("date").cast("date")).first()[0]:
        table.build(actions, through=latest_date - datetime.timedelta(days=1))
        table.merge(actions, latest_date)
    return table.read()


SESSION_TABLE_DAILY_MERGE_SQL = f"""
WITH {sql.SESSIONS_CTE}
SELECT {_SUMMARY},
       CASE (SELECT max(date) FROM actions)
            WHEN first_date THEN 'inserted' WHEN last_date THEN 'updated' ELSE 'unchanged' END AS change
FROM sessions
"""


def sessions_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by start date and hour."""
    return sampling.sessions_per_hour(_load_session_summaries(spark, data_dir))


SESSIONS_PER_HOUR_SQL = f"""
WITH {sql.SESSIONS_CTE}, {sql.sample("sessions")} SELECT start_date, start_hour, sessions FROM quotas
"""


def hourly_sample_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by start date and hour, and compute each hour's quota for a sample of 100."""
    return sampling.hourly_quota(_load_session_summaries(spark, data_dir))


HOURLY_SAMPLE_QUOTA_SQL = f"WITH {sql.SESSIONS_CTE}, {sql.sample('sessions')} SELECT * EXCLUDE (scope) FROM quotas"


def stratified_session_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 100 sessions from the full log, stratified evenly by day and proportionally by hour."""
    sampled_sessions = sampling.draw_sample(
        materialize(_load_session_summaries(spark, data_dir))
    )
    return sampled_sessions.select(*sampling.STRATUM, "slot", *sessions.SESSION_SCHEMA)


STRATIFIED_SESSION_SAMPLE_SQL = f"""
WITH {sql.SESSIONS_CTE}, {sql.sample("sessions")} SELECT start_date, start_hour, slot, {_SUMMARY} FROM drawn
"""


def sample_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all actions from the sampled sessions."""
    actions = read_table(spark, data_dir, "user_visit_action")
    sampled_session_ids = stratified_session_sample(spark, data_dir).select(
        "session_id"
    )
    # Safe to broadcast because the row count is capped by the sample size.
    return actions.join(
        broadcast(sampled_session_ids), "session_id", "left_semi"
    ).select(*actions.columns)


SAMPLE_ACTIONS_SQL = f"""
WITH {sql.SESSIONS_CTE}, {sql.sample("sessions")} SELECT * FROM user_visit_action SEMI JOIN drawn USING (session_id)
"""


def segment_session_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session metrics over a cube of sex, age decade and city, including subtotals."""
    actions = read_table(spark, data_dir, "user_visit_action")
    users = read_table(spark, data_dir, "user_info")
    return segments.profile_sessions(actions, users)


SEGMENT_SESSION_PROFILE_SQL = f"""
WITH {sql.SESSIONS_CTE}
SELECT grouping(sex, age_decade, city)::INT AS level, sex, age_decade, city,
       count(*) AS sessions, count(DISTINCT user_id) AS users, count(*) FILTER (paid) AS paying_sessions,
       avg(step_length) AS mean_steps, quantile_disc(visit_length, 0.5) AS median_seconds
FROM (SELECT *, (floor(age / 10) * 10)::INT AS age_decade FROM sessions JOIN user_info USING (user_id))
GROUP BY CUBE (sex, age_decade, city) HAVING count(*) > 0
"""


def _load_session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.summarize(read_table(spark, data_dir, "user_visit_action"))

"""Cohort queries for all stored session tasks, including the individual filter steps."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import categories, cohort
from sessionlens.operators.tasks import Task, explode_actions_by_task, load_valid_tasks
from sessionlens.queries import shared_sql as sql
from sessionlens.sources.schemas import ACTION_SCHEMA
from sessionlens.sources.tables import read_table

_MEMBER = (
    "task_id",
    "session_id",
    "user_id",
    "age",
    "professional",
    "city",
    "sex",
    "step_length",
)
_PASSING = f"WITH {sql.COHORTS_CTE} SELECT {', '.join(_MEMBER)} FROM"


def scan_actions_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions whose partition date is in each session task's date range."""
    actions, _, tasks = _load_inputs(spark, data_dir)
    return explode_actions_by_task(actions, tasks).select("task_id", *ACTION_SCHEMA)


SCAN_ACTIONS_BY_DATE_SQL = f"""
WITH {sql.TASK_ACTIONS_CTE} SELECT * EXCLUDE (task_type, ts) FROM task_actions WHERE task_type = 'session'
"""


def session_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each session task, return the sessions that pass all of its filters."""
    return _select_cohort_members(spark, data_dir, *cohort.FILTERS)


SESSION_COHORT_SQL = f"{_PASSING} cohorts"


def filter_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each session task, return the sessions whose user is in its age range."""
    return _select_cohort_members(spark, data_dir, "age")


FILTER_AGE_SQL = f"{_PASSING} judged WHERE pass_age"


def filter_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each session task, return the sessions whose user matches its sex filter."""
    return _select_cohort_members(spark, data_dir, "sex")


FILTER_SEX_SQL = f"{_PASSING} judged WHERE pass_sex"


def filter_professional(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each session task, return the sessions whose user matches its occupation filter."""
    return _select_cohort_members(spark, data_dir, "professional")


FILTER_PROFESSIONAL_SQL = f"{_PASSING} judged WHERE pass_professional"


def filter_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each session task, return the sessions whose user matches its city filter."""
    return _select_cohort_members(spark, data_dir, "city")


FILTER_CITY_SQL = f"{_PASSING} judged WHERE pass_city"


def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each session task, return the sessions that searched for any of its keywords."""
    return _select_cohort_members(spark, data_dir, "keywords")


FILTER_KEYWORDS_SQL = f"{_PASSING} judged WHERE pass_keywords"


def filter_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each session task, return the sessions that clicked any of its categories."""
    return _select_cohort_members(spark, data_dir, "categories")


FILTER_CATEGORIES_SQL = f"{_PASSING} judged WHERE pass_categories"


def cohort_filter_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each session task, count the sessions that pass each filter applied independently."""
    return cohort.compute_filter_attrition(*_load_inputs(spark, data_dir))


COHORT_FILTER_ATTRITION_SQL = f"""
WITH {sql.COHORTS_CTE}
SELECT task_id,
       (SELECT count(*) FROM task_sessions WHERE task_sessions.task_id = tasks.task_id) AS in_range,
       count(session_id) AS with_user,
       {", ".join(f"count(*) FILTER (pass_{name}) AS pass_{name}" for name in cohort.FILTERS)},
       (SELECT count(*) FROM cohorts WHERE cohorts.task_id = tasks.task_id) AS pass_all
FROM tasks LEFT JOIN judged USING (task_id) WHERE task_type = 'session' GROUP BY task_id
"""


def cohort_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each session task, return all of its cohort's actions within its date range."""
    actions, users, tasks = _load_inputs(spark, data_dir)
    return cohort.get_cohort_actions(actions, users, tasks).select(
        "task_id", *ACTION_SCHEMA
    )


COHORT_ACTIONS_SQL = (
    f"WITH {sql.COHORTS_CTE} SELECT * EXCLUDE (task_type, ts) FROM cohort_actions"
)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each session task, return its cohort's top ten categories by clicks, orders and payments."""
    actions, users, tasks = _load_inputs(spark, data_dir)
    counts = cohort.session_category_counts(
        actions, tasks, cohort.select_cohort(actions, users, tasks)
    )
    return categories.top_categories(
        categories.sum_category_counts(counts, ["task_id"]), by=["task_id"]
    )


TOP_CATEGORIES_SQL = f"WITH {sql.RANKINGS_CTE} SELECT * FROM top_categories"


def _load_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, list[Task]]:
    tasks = load_valid_tasks(read_table(spark, data_dir, "analysis_task"), "session")
    return (
        read_table(spark, data_dir, "user_visit_action"),
        read_table(spark, data_dir, "user_info"),
        tasks,
    )


def _select_cohort_members(
    spark: SparkSession, data_dir: str, *filters: str
) -> DataFrame:
    return cohort.select_cohort(*_load_inputs(spark, data_dir), filters).select(
        *_MEMBER
    )

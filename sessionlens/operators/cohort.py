"""Cohort selection. A task's cohort is the set of sessions of known users that pass all of its filters.

Sessions are built from the actions in the task's date range, so a session that crosses a boundary is truncated.
Values are matched exactly. A disabled filter passes every session, and a null value fails an enabled filter.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from sessionlens.operators import sessions
from sessionlens.operators.actions import filter_not_null
from sessionlens.operators.categories import count_by_category
from sessionlens.operators.tasks import (
    Task,
    explode_actions_by_task,
    any_task_predicate,
    per_task_predicate,
    task_ids,
)
from sessionlens.plans.bloom import BloomFilter
from sessionlens.plans.reuse import materialize_counted
from sessionlens.plans.unions import union_by_name

_USER_FILTERS = ("age", "sex", "professional", "city")
_BEHAVIOUR_FILTERS = ("keywords", "categories")
FILTERS = (*_USER_FILTERS, *_BEHAVIOUR_FILTERS)


def select_cohort(
    actions: DataFrame,
    users: DataFrame,
    tasks: Sequence[Task],
    filters: Iterable[str] = FILTERS,
) -> DataFrame:
    """Return one row per task and session that passes ``filters``, with the session summary and user attributes."""
    filters = tuple(filters)

    def build_user_filter(task: Task) -> Column:
        return _all_of(
            predicate
            for name, predicate in _user_predicates(task).items()
            if name in filters
        )

    eligible_users = users.filter(any_task_predicate(tasks, build_user_filter))
    flagged = sessions.with_users(
        _summarize_task_sessions(actions, tasks), eligible_users
    ).withColumns(_user_filter_flags(tasks))
    return flagged.filter(_passes_filters(filters)).select(
        "task_id", *sessions.SESSION_SCHEMA, "age", "professional", "city", "sex"
    )


def get_session_actions(
    actions: DataFrame, tasks: Sequence[Task], selected_sessions: DataFrame
) -> DataFrame:
    """Return the in-range actions for the (task, session) pairs in ``selected_sessions``, ignoring duplicate pairs."""
    return explode_actions_by_task(actions, tasks).join(
        selected_sessions, ["task_id", "session_id"], "left_semi"
    )


def get_cohort_actions(
    actions: DataFrame, users: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Return all in-range actions of each task's cohort.

    A Bloom filter drops nearly all non-matching actions before the join, so a small cohort needs only a small shuffle.
    """
    join_keys = ["task_id", "session_id"]
    cohort, count = materialize_counted(
        select_cohort(actions, users, tasks).select(*join_keys)
    )
    return (
        BloomFilter(cohort, join_keys, count)
        .probably_in(explode_actions_by_task(actions, tasks))
        .join(cohort, join_keys, "left_semi")
    )


def session_category_counts(
    actions: DataFrame, tasks: Sequence[Task], cohort: DataFrame
) -> DataFrame:
    """Count clicks, orders and payments per task, cohort session, date and category.

    Actions are aggregated and shuffled once, regardless of the number of tasks. Aggregating before the join reduces
    even a very long session to one row per date and category.
    """
    in_range_actions = filter_not_null(actions, "session_id").filter(
        any_task_predicate(tasks, Task.covers_date)
    )
    counts = count_by_category(in_range_actions, ["session_id", "date"])
    return counts.join(cohort.select("task_id", "session_id"), "session_id").filter(
        per_task_predicate(tasks, Task.covers_date)
    )


def compute_filter_attrition(
    actions: DataFrame, users: DataFrame, tasks: Sequence[Task]
) -> DataFrame:
    """Count each task's sessions: in range, with a known user, passing each filter alone and passing all filters."""
    flagged = (
        _summarize_task_sessions(actions, tasks)
        .join(users.withColumn("known", lit(True)), "user_id", "left")
        .withColumns(_user_filter_flags(tasks))
    )
    has_user = col("known")
    return (
        union_by_name([flagged, task_ids(actions.sparkSession, tasks)])
        .groupBy("task_id")
        .agg(
            F.count("step_length").alias("in_range"),
            count_if(has_user).alias("with_user"),
            *(
                count_if(has_user & _passes_filters([name])).alias(f"pass_{name}")
                for name in FILTERS
            ),
            count_if(has_user & _passes_filters(FILTERS)).alias("pass_all"),
        )
    )


def _summarize_task_sessions(actions: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Summarize sessions per task, with a boolean flag for each behaviour filter.

    The flags avoid collecting keyword or category lists. Multiple tasks share one summary per session and date, so
    only the summaries are replicated per task rather than the whole log.
    """
    predicates = {
        (task.task_id, name): predicate
        for task in tasks
        for name, predicate in _behaviour_predicates(task).items()
    }
    flags = {key: f"flag{index}" for index, key in enumerate(predicates)}
    flagged = actions.withColumns(
        {flags[key]: predicate for key, predicate in predicates.items()}
    )

    def aggregate_pass_flag(name: str) -> Column:
        flags_by_task = {
            task_id: col(flag)
            for (task_id, filter_name), flag in flags.items()
            if filter_name == name
        }
        return bool_or(
            per_task_predicate(tasks, lambda task: flags_by_task.get(task.task_id))
        ).alias(f"pass_{name}")

    pass_flags = map(aggregate_pass_flag, _BEHAVIOUR_FILTERS)
    if len(tasks) == 1:
        return sessions.summarize(
            explode_actions_by_task(flagged, tasks), *pass_flags, by=["task_id"]
        )
    daily = sessions.summarize(
        flagged, *(bool_or(flag).alias(flag) for flag in flags.values()), by=["date"]
    )
    return sessions.merge_summaries(
        explode_actions_by_task(daily, tasks), *pass_flags, by=["task_id"]
    )


def _behaviour_predicates(task: Task) -> dict[str, Column]:
    """Return the task's enabled action-level predicates, keyed by filter name."""
    predicates = {
        "keywords": _optional_isin(col("search_keyword"), task.keywords),
        "categories": _optional_isin(
            col("click_category_id").cast("string"), task.category_ids
        ),
    }
    return {
        name: predicate
        for name, predicate in predicates.items()
        if predicate is not None
    }


def _user_filter_flags(tasks: Sequence[Task]) -> dict[str, Column]:
    predicates = {task.task_id: _user_predicates(task) for task in tasks}
    return {
        f"pass_{name}": per_task_predicate(
            tasks, lambda task: predicates[task.task_id].get(name)
        )
        for name in _USER_FILTERS
    }


def _user_predicates(task: Task) -> dict[str, Column]:
    """Return the task's enabled user-level predicates, keyed by filter name."""
    has_age_range = task.start_age is not None and task.end_age is not None
    predicates = {
        "age": (
            col("age").between(task.start_age, task.end_age) if has_age_range else None
        ),
        "sex": None if task.sex is None else col("sex") == task.sex,
        "professional": _optional_isin(col("professional"), task.professionals),
        "city": _optional_isin(col("city"), task.cities),
    }
    return {
        name: predicate
        for name, predicate in predicates.items()
        if predicate is not None
    }


def _optional_isin(value: Column, allowed: Sequence[str] | None) -> Column | None:
    return None if allowed is None else value.isin(*allowed)


def _passes_filters(filters: Iterable[str]) -> Column:
    return _all_of(col(f"pass_{name}") for name in filters)


def _all_of(predicates: Iterable[Column]) -> Column:
    return reduce(operator.and_, predicates, lit(True))

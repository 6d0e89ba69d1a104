"""Tests for session analysis on a dataset small enough to verify by hand."""

import uuid
from dataclasses import field

import pytest
from sessionlens.operators.cohort import select_cohort
from sessionlens.operators.tasks import Task, TaskError, find_task
from sessionlens.sources.schemas import RESULT_SCHEMAS
from tests.comparing import assert_rows_equal
from tests.rows import make_action, timestamp_at, make_df

LONG_KEYWORD = "茶" * 40_000

ACTIONS = [
    make_action("a", 0, search_keyword=LONG_KEYWORD),
    make_action("a", 2, click_category_id=0),
    make_action("a", 2, click_category_id=0),
    make_action("a", 5, click_category_id=7, search_keyword=""),
    make_action("a", 86400, click_category_id=7),
    make_action(
        "b",
        0,
        user_id=2,
        click_category_id=7,
        order_category_ids="7,7,x",
        pay_category_ids="9",
    ),
    make_action("stranger", user_id=3, click_category_id=5),
]
USERS = [
    (1, "ann", "Ann", 30, "cook", "Ash", "female"),
    (2, "bo", "Bo", None, "", "Elm", "male"),
]
PARAMETERS = {
    1: '{"endDate": ["2024-03-01"]}',
    2: '{"sex": ["male"]}',
    3: '{"sex"',
    4: '{"cities": ["Oak"]}',
}
TASKS = [
    {"task_id": task_id, "task_type": "session", "task_param": params}
    for task_id, params in PARAMETERS.items()
]

FIRST_TASK_RESULTS = {
    "session_aggr_stat": [(1, 2, 0.0, 0.5, *[0.0] * 7, 0.5, 0.5, *[0.0] * 4)],
    "session_random_extract": [
        (1, "a", timestamp_at(0), LONG_KEYWORD, "0,7"),
        (1, "b", timestamp_at(0), "", "7"),
    ],
    "session_detail": [
        tuple(
            {"task_id": 1, **row}.get(name) for name in RESULT_SCHEMAS["session_detail"]
        )
        for row in [*ACTIONS[:4], ACTIONS[5]]
    ],
    "top10_category": [(1, 7, 2, 2, 0), (1, 0, 2, 0, 0), (1, 9, 0, 0, 1)],
    "top10_session": [(1, 7, "a", 1), (1, 7, "b", 1), (1, 0, "a", 2)],
}


@pytest.fixture
def shop(spark):
    return make_df(spark, "user_visit_action", ACTIONS), make_df(
        spark, "user_info", USERS
    )


@pytest.fixture
def tasks(spark):
    return make_df(spark, "analysis_task", TASKS)


def test_filters_select_whole_sessions(shop):
    cases = [
        ({}, "ab"),
        ({"start_age": 30, "end_age": 30}, "a"),
        ({"start_age": 99}, "ab"),
        ({"sex": "Male"}, ""),
        ({"professionals": ["cook"]}, "a"),
        ({"cities": []}, ""),
        ({"keywords": ["茶"]}, ""),
        ({"category_ids": ["0", "9"]}, "a"),
        ({"category_ids": ["07"]}, ""),
        ({"start_date": "2024-03-02", "category_ids": ["0"]}, ""),
        ({"cities": ["Ash", "Elm"], "category_ids": ["7"], "sex": "male"}, "b"),
    ]
    cohorts_df = select_cohort(
        *shop, [Task(task_id, **filters) for task_id, (filters, _) in enumerate(cases)]
    )
    step_lengths = {"a": 5, "b": 1}
    expected = [
        (task_id, session, step_lengths[session])
        for task_id, (_, sessions) in enumerate(cases)
        for session in sessions
    ]
    assert_rows_equal(
        cohorts_df.select("task_id", "session_id", "step_length"), expected
    )


@pytest.mark.parametrize(
    ("task_id", "message"), [(9, "no task with id 9"), (3, "not a JSON object")]
)
def test_missing_or_malformed_task_raises_task_error(tasks, task_id, message):
    with pytest.raises(TaskError, match=message):
        find_task(tasks, task_id)

"""Test the built-in queries on small datasets against results computed by hand or in plain Python."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from typing import NamedTuple

import pytest

from sessionlens.queries.index import all_queries
from tests.comparing import assert_rows_equal
from tests.rows import make_action, timestamp_at, write_tables

SECONDS_PER_DAY = 86400
MARCH_DATES = [None, *(date(2024, 3, day) for day in range(1, 10))]
CLERK, CREDIT, DEBIT = "职员", "贷", "借"


class Example(NamedTuple):
    tables: dict[str, list]
    expected: list[tuple]


def make_employee(
    employee_id, name, job=None, salary=None, commission=None, department=None
):
    return employee_id, name, job, None, None, salary, commission, department


def make_user(user_id, age=None, city=None, sex=None):
    return user_id, f"user{user_id}", None, age, None, city, sex


def task(task_id, task_type, task_param):
    return {"task_id": task_id, "task_type": task_type, "task_param": task_param}


def make_page_views(session_id, *page_ids):
    return [
        make_action(session_id, second, page_id=page_id)
        for second, page_id in enumerate(page_ids)
    ]


def make_booking(direction, amount, balance, day="20240101", time="1", account="1"):
    return "b", account, direction, amount, balance, day, time


def make_guarantee(src, dst, amount=1.0):
    return src, f"firm {src}", dst, f"firm {dst}", amount


def staff_examples() -> dict[str, Example]:
    ann, bernard, chloe, null_employee, sam = employees = [
        make_employee(1, "Ann", CLERK, 1000.0, 0.0, 10),
        make_employee(2, "Bernard", CLERK, 1500.0, None, 10),
        make_employee(3, "chloé A", "sales", 1000.0, 1000.0, 30),
        make_employee(4, None),
        make_employee(5, " Sam", f"{CLERK} ", 500.0, 600.0, 20),
    ]
    salary_grades = [(1, 500.0, 1500.0), (2, 900.0, 2000.0), (3, 0.0, None)]
    tables = {
        "emp": employees,
        "dept": [(30, "Sales", "Elm"), (20, None, None), (40, "Idle", "Oak")],
        "salgrade": salary_grades,
    }
    expected_by_filter = {
        "dept_30": [chloe],
        "clerk": [ann, bernard],
        "comm_over_sal": [sam],
        "comm_over_60pct": [chloe, sam],
        "name_has_a": [ann, chloe],
        "name_starts_abs": [ann, bernard],
        "name_length_7": [bernard, chloe],
        "name_without_r": [ann, chloe, sam],
    }
    matched_rows = [(*chloe, "Sales", "Elm"), (*sam, None, None)]
    unmatched_rows = [ann, bernard, null_employee]
    large_department = [
        make_employee(10 + i, name, job, department=7)
        for i, (name, job) in enumerate(zip("baBaé", "xXxxx"))
    ]
    small_department = [make_employee(20 + i, None, department=8) for i in range(4)]
    tied_salary_employees = [
        make_employee(100 - i, None, salary=float(i // 2)) for i in range(18)
    ]
    return {
        "staff_screens": Example(
            tables,
            [
                (name, *row[:2], row[7])
                for name, rows in expected_by_filter.items()
                for row in rows
            ],
        ),
        "staff_with_department": Example(tables, matched_rows),
        "staff_in_known_departments": Example(tables, [chloe, sam]),
        "staff_without_department": Example(tables, unmatched_rows),
        "staff_directory": Example(
            tables, [*matched_rows, *((*row, None, None) for row in unmatched_rows)]
        ),
        "graded_staff_report": Example(
            tables,
            [
                (1, "Ann", 1000.0, 1, 10, None, "有奖金"),
                (1, "Ann", 1000.0, 2, 10, None, "有奖金"),
                (2, "Bernard", 1500.0, 2, 10, None, "没有奖金"),
            ],
        ),
        "department_summary": Example(
            {"emp": [*large_department, *small_department, null_employee]},
            [
                (7, 5, "人数较多", 2, "B,a,a,b,é"),
                (8, 4, "人数较少", 0, ""),
                (None, 1, "人数较少", 0, ""),
            ],
        ),
        "lowest_paid_staff": Example(
            {
                "emp": [
                    *tied_salary_employees,
                    sam,
                    null_employee,
                    make_employee(6, None),
                ]
            },
            [
                *((i + 1, 100 - (i ^ 1), None, float(i // 2)) for i in range(18)),
                (19, 5, " Sam", 500.0),
                (20, 4, None, None),
            ],
        ),
    }


def page_examples() -> dict[str, Example]:
    landing_actions = [
        *make_page_views("pays with a bad time", 1),
        make_action(
            "pays with a bad time", page_id=2, action_time="soon", pay_category_ids="7"
        ),
        *make_page_views("pays without a page", 1, 1),
        make_action("pays without a page", -5, pay_category_ids="7"),
        *make_page_views("leaves", 1),
        *make_page_views("goes on", 1, 0),
        make_action("tied", page_id=4),
        make_action("tied", page_id=3, pay_category_ids=","),
        make_action("never timed", page_id=9, action_time=None),
    ]
    flow_actions = [
        *make_page_views("a", 1, 2, 1, 2),
        *make_page_views("b", 1, 9, 2, 1),
        make_action("c", SECONDS_PER_DAY, page_id=1),
    ]
    flow_task = task(
        1, "page", '{"endDate": ["2024-03-01"], "targetPageFlow": ["1,2,1,5,1"]}'
    )
    path_actions = (
        [
            row
            for session_id in "abcde"
            for row in make_page_views(session_id, 1, 1, 2, 1, 2)
        ]
        + make_page_views("f", 2, 1)
        + make_page_views("g", 2)
    )
    path_actions += [
        row for session_id in "hij" for row in make_page_views(session_id, 7, 8)
    ]
    path_session_counts = {"1>2": 5, "2>1": 6, "1>2>1": 5, "2>1>2": 5, "1>2>1>2": 5}
    return {
        "landing_page_outcomes": Example(
            {"user_visit_action": landing_actions}, [(1, 4, 0.5, 0.5), (3, 1, 0.0, 0.0)]
        ),
        "page_flow_conversion": Example(
            {"user_visit_action": flow_actions, "analysis_task": [flow_task]},
            [
                (1, 1, None, 1, 4, None),
                (1, 2, 1, 2, 2, 0.5),
                (1, 3, 2, 1, 2, 1.0),
                (1, 4, 1, 5, 0, 0.0),
                (1, 5, 5, 1, 0, None),
            ],
        ),
        "frequent_page_paths": Example(
            {"user_visit_action": path_actions},
            [
                (path, path.count(">") + 1, n, n / 10)
                for path, n in path_session_counts.items()
            ],
        ),
    }


def catalogue_examples() -> dict[str, Example]:
    def make_clicks(column, **items_by_session):
        return [
            make_action(session_id, **{column: item})
            for session_id, items in items_by_session.items()
            for item in items
        ]

    # The first three JSON payloads are intentionally invalid.
    attribute_payloads = [
        '{"price":1},{"price":2}]',
        '{"price":2},1] junk',
        "[]",
        '{"brand":1.50,"price":"1e999"}',
    ]
    attribute_payloads += [
        "[{'brand':' 1.50 ','product_status':'1'},{'price':2.5,'brand':{}}]"
    ]
    trend_actions = [
        make_action("s", day * SECONDS_PER_DAY, click_category_id=category_id)
        for day, category_id in [(0, 1), (0, 1), (1, 1), (1, 2), (7, 2)]
    ]
    basket_actions = [
        make_action("s", order_category_ids=ids)
        for ids in ["10,2,3,3"] * 5 + ["2"] * 15 + ["3"] * 16 + ["x"]
    ]
    basket_actions += [make_action("s", order_category_ids="8,9")] * 4
    category_actions = [
        make_action(None, click_category_id=0),
        make_action("s", order_category_ids="01,x,,1", pay_category_ids="2"),
    ]
    products = [(5, "tea", None)]
    city_actions = [
        make_action("s", user_id=user_id, click_product_id=product_id)
        for user_id, product_id in [(1, 6), (1, 5), (2, 5), (3, 5), (9, 5)]
    ]
    product_actions = [
        make_action("s", click_product_id=6, order_product_ids="5,5"),
        make_action("s", click_product_id=5),
    ]
    product_actions += [
        make_action("s", pay_product_ids="4,3"),
        make_action("s", SECONDS_PER_DAY, click_product_id=6),
    ]
    return {
        "product_attributes": Example(
            {
                "product_info": [
                    (product_id, None, payload)
                    for product_id, payload in enumerate(attribute_payloads)
                ]
            },
            [
                *((product_id, 0, False, None, None, None) for product_id in range(3)),
                (3, 0, True, None, "1.5", None),
                (4, 0, True, 1, " 1.50 ", None),
                (4, 1, True, None, None, 2.5),
            ],
        ),
        "visited_categories": Example(
            {"user_visit_action": category_actions}, [(0,), (1,), (2,)]
        ),
        "category_daily_trend": Example(
            {"user_visit_action": trend_actions},
            [
                (MARCH_DATES[1], 1, 2, 2, 2, 1),
                (MARCH_DATES[1], 2, 0, 0, 0, 2),
                (MARCH_DATES[2], 1, 1, -1, 3, 1),
                (MARCH_DATES[2], 2, 1, 1, 1, 1),
                (MARCH_DATES[8], 1, 0, 0, 1, 2),
                (MARCH_DATES[8], 2, 1, 1, 2, 1),
            ],
        ),
        "category_affinity": Example(
            {
                "user_visit_action": make_clicks(
                    "click_category_id",
                    a=[0, 1, 1],
                    b=[0, 1, 2],
                    c=[2],
                    d=[0],
                    e=[None],
                )
            },
            [(0, 1, 2, 3, 2, 8 / 6), (0, 2, 1, 3, 2, 4 / 6), (1, 2, 1, 2, 2, 1.0)],
        ),
        "approx_similar_products": Example(
            {
                "user_visit_action": [
                    make_action(str(session_id), click_product_id=product_id)
                    for product_id, session_ids in {
                        4: range(3),
                        3: range(12),
                        2: range(13),
                        1: range(2),
                    }.items()
                    for session_id in session_ids
                ]
            },
            [(3, 4, 3, 0.25), (2, 3, 12, 12 / 13)],
        ),
        "order_basket_rules": Example(
            {"user_visit_action": basket_actions},
            [
                ("10", 2, 5, 1.0, 2.0),
                ("10", 3, 5, 1.0, 40 / 21),
                ("2", 10, 5, 0.25, 2.0),
                ("2", 3, 5, 0.25, 10 / 21),
                ("2,3", 10, 5, 1.0, 8.0),
                ("2,10", 3, 5, 1.0, 40 / 21),
                ("3,10", 2, 5, 1.0, 2.0),
            ],
        ),
        "city_top_products": Example(
            {
                "user_visit_action": city_actions,
                "user_info": [
                    make_user(1, city="Ash"),
                    make_user(2, city="ash"),
                    make_user(3, city=""),
                ],
                "product_info": products,
            },
            [
                ("Ash", 1, 5, "tea", 1, 0.5),
                ("Ash", 2, 6, None, 1, 0.5),
                ("ash", 1, 5, "tea", 1, 1.0),
            ],
        ),
        "product_task_ranking": Example(
            {
                "user_visit_action": product_actions,
                "product_info": products,
                "analysis_task": [
                    task(1, "product", '{"endDate": ["2024-03-01"]}'),
                    task(2, "session", "{}"),
                ],
            },
            [
                (1, 1, 5, "tea", 1, 2, 0),
                (1, 2, 6, None, 1, 0, 0),
                (1, 3, 3, None, 0, 0, 1),
                (1, 4, 4, None, 0, 0, 1),
            ],
        ),
    }


def visitor_examples() -> dict[str, Example]:
    searches = [
        ("a", " Tea"),
        ("a", "tea "),
        (None, "TEA"),
        ("a", "É"),
        ("b", "É"),
        ("a", "é"),
        ("a", "b"),
        ("a", " "),
    ]
    retention_actions = [
        make_action("s", day * SECONDS_PER_DAY, user_id=user_id)
        for user_id, day in [(1, 0), (1, 0), (1, 2), (2, 0), (3, 1), (None, 5)]
    ]
    profile_actions = [
        make_action("a", day * SECONDS_PER_DAY, click_category_id=category_id)
        for day, category_id in [(0, 9), (2, 9), (3, 4), (3, 4)]
    ]
    profile_actions += [
        make_action("b", action_time="", pay_category_ids="1"),
        make_action(None, pay_category_ids="x"),
    ]
    segment_actions = [
        make_action(session_id, second)
        for session_id, duration in zip("abcd", (1, 5, 20, 90))
        for second in (0, duration)
    ]
    segment_actions += [
        make_action("e", action_time=None, pay_category_ids="3"),
        make_action("stranger", user_id=2),
    ]
    dirty_actions = [
        *[make_action("s")] * 3,
        make_action(None, user_id=None, action_time="2024-03-01 24:00:00"),
    ]
    dirty_actions += [
        make_action(
            "s",
            -1,
            date="2024-03-01",
            user_id=2,
            click_product_id=0,
            order_product_ids="1, 2",
        )
    ]
    cohort_actions = [
        make_action("a", search_keyword="tea"),
        make_action("b", user_id=2),
        make_action("c", user_id=3),
        make_action("d", SECONDS_PER_DAY),
    ]
    cohort_filters = '{"endDate":["2024-03-01"], "startAge":[30], "endAge":[30], "keywords":["tea,ale"], "cities":["Elm"]}'
    enrichment_tables = {
        "user_visit_action": [
            make_action("a"),
            make_action("a"),
            make_action("b", user_id=2),
            make_action("c", user_id=3),
        ],
        "user_info": [make_user(1, 20), make_user(2, 50)],
    }
    return {
        "daily_top_keywords": Example(
            {
                "user_visit_action": [
                    make_action(session_id, search_keyword=keyword)
                    for session_id, keyword in searches
                ]
            },
            [
                ("2024-03-01", *row)
                for row in [
                    (1, "É", 2, 2),
                    (2, "tea", 1, 3),
                    (3, "b", 1, 1),
                    (4, "é", 1, 1),
                ]
            ],
        ),
        "user_retention": Example(
            {"user_visit_action": retention_actions},
            [
                (MARCH_DATES[1], 0, 2, 2, 1.0),
                (MARCH_DATES[1], 2, 2, 1, 0.5),
                (MARCH_DATES[2], 0, 1, 1, 1.0),
            ],
        ),
        "user_activity_profile": Example(
            {
                "user_visit_action": profile_actions,
                "user_info": [make_user(1), make_user(2)],
            },
            [
                (1, 6, 2, 1, timestamp_at(3 * SECONDS_PER_DAY), 3, 2, 4),
                (2, 0, 0, 0, None, 0, 0, None),
            ],
        ),
        "segment_session_profile": Example(
            {
                "user_visit_action": segment_actions,
                "user_info": [make_user(1, 39, None, "male")],
            },
            [
                (
                    grouping_id,
                    None if grouping_id & 4 else "male",
                    None if grouping_id & 2 else 30,
                    None,
                    5,
                    1,
                    1,
                    9 / 5,
                    5,
                )
                for grouping_id in range(8)
            ],
        ),
        "action_quality_audit": Example(
            {"user_visit_action": dirty_actions, "user_info": [make_user(1)]},
            [("2024-03-01", 5, 2, 1, 1, 1, 1, 1, 1, 1)],
        ),
        "cohort_filter_attrition": Example(
            {
                "user_visit_action": cohort_actions,
                "user_info": [make_user(1, 30, "Ash"), make_user(2, None, "Elm")],
                "analysis_task": [
                    task(1, "session", cohort_filters),
                    task(2, "session", '{"sex":["male"]},0] junk'),
                ],
            },
            [(1, 3, 2, 1, 2, 2, 1, 1, 2, 0)],
        ),
        "action_user_enrich_job": Example(
            enrichment_tables,
            [
                (user_id, f"user{user_id}", age, "2024-03-01", str(timestamp_at(0)))
                for user_id, age in [(1, 20), (1, 20), (2, 50)]
            ],
        ),
        "sql_over_view": Example(enrichment_tables, [("2024-03-01", 3, 2, 30.0)]),
    }


def reference_risk_scores(edge_weights: dict[int, dict[int, float]]) -> list[tuple]:
    scores = dict.fromkeys(edge_weights, 1 / len(edge_weights))
    transition_probs = {
        company: out_weights or dict.fromkeys(edge_weights, 1 / len(edge_weights))
        for company, out_weights in edge_weights.items()
    }
    for _ in range(20):
        contributions = {
            dst: sum(
                scores[src] * transition_probs[src].get(dst, 0) for src in edge_weights
            )
            for dst in edge_weights
        }
        scores = {
            company: 0.15 / len(edge_weights) + 0.85 * contributions[company]
            for company in edge_weights
        }
    return list(scores.items())


def guarantee_examples() -> dict[str, Example]:
    edges = [
        make_guarantee(1, 2),
        make_guarantee(1, 2),
        make_guarantee(2, 1, 5.0),
        make_guarantee(3, 2, 6.0),
        make_guarantee(2, 2, 9.0),
    ]
    edges += [(3, "alias", 4, None, None), make_guarantee(5, None)]
    graph_tables = {"guarantee_edge": edges}
    clique_edges = [
        make_guarantee(src, dst) for src in range(1, 5) for dst in range(src + 1, 5)
    ]
    peripheral_edges = [
        make_guarantee(*pair)
        for pair in [(5, 1), (5, 2), (5, 6), (6, 1), (1, 6), (6, 6)]
    ]
    company_accounts = [
        ("firm 1", "1"),
        ("firm 2", "1"),
        ("firm 2", "2"),
        ("firm 3", "3"),
    ]
    account_rows = [
        (record_id, None, "b", *company_account, None)
        for record_id, company_account in enumerate(company_accounts)
    ]
    ledger_entries = [
        make_booking(CREDIT, 1.0, 7.25),
        make_booking(DEBIT, 1.0, 6.25),
        make_booking(CREDIT, 1.0, 9.0, account="3"),
    ]
    return {
        "guarantee_risk_rank": Example(
            graph_tables,
            reference_risk_scores({1: {2: 1}, 2: {1: 0.25, 3: 0.75}, 3: {}, 4: {}}),
        ),
        "guarantee_company_exposure": Example(
            graph_tables,
            [
                (1, "firm 1", 2, 2.0, 1, 5.0, 1),
                (2, "firm 2", 2, 14.0, 4, 17.0, 2),
                (3, "alias", 2, 6.0, 0, 0.0, 2),
                (4, None, 0, 0.0, 1, 0.0, 1),
            ],
        ),
        "guarantee_component_links": Example(
            graph_tables, [(1, 1, 4, 2, 16.0), (3, 1, 1, 1, 6.0), (3, 4, 1, 1, 0.0)]
        ),
        "guarantee_circle_cover": Example(
            {
                **graph_tables,
                "account_wide": account_rows,
                "ledger_entry": ledger_entries,
            },
            [(1, 2, 16.0, 2, 725)],
        ),
        "guarantee_dense_core": Example(
            {"guarantee_edge": clique_edges + peripheral_edges},
            [(1, 3, 5), (2, 3, 4), (3, 3, 3), (4, 3, 3)],
        ),
    }


def ledger_examples() -> dict[str, Example]:
    entries = [
        make_booking(CREDIT, 10.0, 10.0, "20240130"),
        *[make_booking(DEBIT, 12.5, -2.5, "20240201")] * 2,
    ]
    entries += [
        make_booking(CREDIT, 1.0, 11.0, "20240204"),
        make_booking(DEBIT, 1.0, 1.0, "20240230"),
    ]
    entries += [make_booking(CREDIT, 0.07, 0.07, "20240205", account="2")]
    ledger_tables = {
        "ledger_entry": entries,
        "account_wide": [
            (record_id, None, "b", None, "1", None) for record_id in (1, 2)
        ],
    }

    def make_timestamp(second: int) -> datetime:
        return datetime(2024, 1, 1, 0, 0, second)

    def make_holder_row(time, *holder_fields):
        return "b", "1", make_timestamp(time), CREDIT, 1.0, 1.0, *holder_fields

    account_changes = [
        (1, make_timestamp(2), False, 7, "u", "b", "Renamed", "1", None)
    ] * 2
    account_changes += [
        (2, make_timestamp(3), False, 5, None, "b", "Lower id", "1", None),
        (3, make_timestamp(4), True, 5, *[None] * 5),
    ]
    account_changes += [
        (4, make_timestamp(5), False, 7, "u", "b", "Moved away", "2", None)
    ]
    return {
        "ledger_balance_breaks": Example(
            ledger_tables, [("b", "1", date(2024, 2, 4), 1, CREDIT, 100, 1100, 1000)]
        ),
        "ledger_average_daily_balance": Example(
            ledger_tables,
            [
                ("b", "1", date(2024, 1, 30), 7, 3450, 34.5 / 7, -250, 3),
                ("b", "2", date(2024, 2, 5), 1, 7, 0.07, 7, 0),
            ],
        ),
        "branch_monthly_turnover": Example(
            ledger_tables,
            [
                ("b", "2024-01", 1, 1000, 0, 1, 0, 1000),
                ("b", "2024-02", 4, 107, 2500, 2, 1, -1393),
            ],
        ),
        "ledger_reject_summary": Example(ledger_tables, [("b", "bad_date", 1, 1 / 6)]),
        "account_version_history": Example(
            {
                "account_wide": [(7, "u", "b", "First", "1", None)],
                "account_delta": account_changes,
            },
            [
                (7, "u", "b", "First", "1", None, None, None, make_timestamp(2)),
                (
                    7,
                    "u",
                    "b",
                    "Renamed",
                    "1",
                    None,
                    1,
                    make_timestamp(2),
                    make_timestamp(5),
                ),
                (7, "u", "b", "Moved away", "2", None, 4, make_timestamp(5), None),
                (
                    5,
                    None,
                    "b",
                    "Lower id",
                    "1",
                    None,
                    2,
                    make_timestamp(3),
                    make_timestamp(4),
                ),
            ],
        ),
        "ledger_holder_job": Example(
            {
                "account_wide": [(7, "u", "b", "First", "1", None)],
                "account_delta": account_changes,
                "ledger_entry": [
                    make_booking(CREDIT, 1.0, 1.0, time=time)
                    for time in [*"112345", "60", "240000"]
                ],
            },
            [
                *[make_holder_row(1, 1, 7, 1, "u", "First")] * 2,
                make_holder_row(2, 1, 7, 2, "u", "Renamed"),
                make_holder_row(3, 2, 5, 1, None, "Lower id"),
                make_holder_row(4, 1, 7, 2, "u", "Renamed"),
                make_holder_row(5, 0, None, None, None, None),
            ],
        ),
    }


EXAMPLES = {
    **staff_examples(),
    **page_examples(),
    **catalogue_examples(),
    **visitor_examples(),
    **guarantee_examples(),
    **ledger_examples(),
}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by query name."""

    def run_query(name: str, data_dir) -> list:
        return all_queries()[name](
            spark.newSession(), write_tables(data_dir, **EXAMPLES[name].tables)
        ).collect()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(answers, name):
    assert_rows_equal(answers[name].result(), EXAMPLES[name].expected)

"""Small synthetic test tables covering ties, duplicates, boundary values and malformed text."""

from datetime import datetime, timedelta
from random import Random

from tests.rows import Rows, log_line

# The night of the DST transition in the tests' time zone, when clocks skip from 2:00 to 3:00.
_BEFORE_MIDNIGHT = datetime(2024, 3, 9, 23, 59, 30)

_GAP_SECONDS = [0, 0, 0, 1, 1, 3, 9, 59, 60, 600, 1800, 1801, 3600, 86400, 86401]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "null",
    "2024-03-10",
    "2024-02-30 1:00:00",
    "2024-03-10 24:00:00",
    "2024-03-10 1:00:60",
    "2024-03-10T01:00:00",
    "2024-3-10 01:00:00",
    " 2024-03-10 1:00:00",
    "2024-03-10 1:00:00\n",
    "0000-01-01 00:00:00",
]
_KEYWORDS = [
    "tea",
    "TEA",
    " tea ",
    "tea pot",
    "a,b",
    "茶壶",
    "茶",
    "É",
    "é",
    "é",
    "😀",
    "～",
    " ",
    "null",
]
_UNSERIALIZABLE_KEYWORDS = ["two\nlines", "back\rup", "un\x01it"]
_ID_LISTS = [
    "1",
    "1,2",
    "1,2,3",
    "1,2,3,12",
    "2,2",
    "007,0",
    ",3,,",
    "",
    ",",
    "x,1",
    "-1",
    " 2",
    "3\n",
    "9" * 19,
    "１",
]
_ATTRIBUTES = [
    '{"product_status": 1, "brand": " Vela ", "price": 2.5}',
    "{'product_status': '0', 'brand': '[new]', 'price': '1e2'}",
    '[{"price": 1}, {"Price": 2, "product_status": 1.5}, {}]',
    '{"brand": null, "price": "cheap", "product_status": true, "previous": {"price": 3}}',
    '{"brand": {"name": "x"}, "price": "NaN", "product_status": 99999999999}',
    '{"price": 1} trailing',
    '[{"price": 1}, 3]',
    '[{"price": 1}, null]',
    '{"price": 1',
    "[]",
    "7",
    "",
    None,
]
_TASKS = [
    ("session", "new", '{"startDate": "2024-03-10"}'),
    (
        "session",
        None,
        "{'startDate': ['2024-03-10'], 'startAge': [-5], 'endAge': ['40']}",
    ),
    ("session", "new", "{}"),
    ("session", "finished", '{"sex": ["female", "male"], "startAge": ["30"]}'),
    (
        "session",
        "Finished",
        '{"keywords": ["tea,茶,"], "categoryIds": ["0,01,12"], "cities": []}',
    ),
    (
        "session",
        "running",
        '{"cities": ["Ash,"], "professionals": ["cook"], "endDate": ["2024-03-11"]}',
    ),
    (
        "session",
        "new",
        '{"cities": [","], "startAge": ["x"], "endAge": ["9"], "sex": [null]}',
    ),
    ("session", "new", '{"startDate": ["2030-01-01"]}'),
    ("session", "failed", '{"startDate"'),
    ("session", "new", None),
    (
        "page",
        "new",
        '{"targetPageFlow": ["0,1,1,x,02,77,0"], "startDate": ["2024-03-10"]}',
    ),
    ("page", "new", '{"targetPageFlow": ["2,1"]}'),
    ("page", "new", "{}"),
    ("product", "new", '{"endDate": ["2024-03-11"]}'),
    (None, "new", "{}"),
]


def generate_edge_case_tables(seed: int) -> dict[str, Rows]:
    rng = Random(seed)
    choice = rng.choice
    actions = _generate_actions(rng)
    return {
        "user_visit_action": actions,
        "action_log_lines": _generate_log_lines(
            rng, rng.sample(actions, 40) + _generate_actions(rng)[:80]
        ),
        "user_info": [
            {
                "user_id": user_id,
                "username": choice(["kim", "", None]),
                "age": choice([None, -3, 0, 19, 20, 40, 41]),
                "professional": choice(["cook", "cook", "Cook", "", None]),
                "city": choice(["Ash", "Ash", "ash", "Elm ", "", None]),
                "sex": choice(["male", "female", "", None]),
            }
            for user_id in range(10)
        ],
        "product_info": [
            (product_id, choice(["cup", None]), text)
            for product_id, text in enumerate(_ATTRIBUTES)
        ],
        "analysis_task": [
            {
                "task_id": task_id,
                "task_type": task_type,
                "task_status": status,
                "task_param": parameters,
            }
            for task_id, (task_type, status, parameters) in enumerate(_TASKS)
        ],
        "guarantee_edge": _generate_guarantees(rng),
        "ledger_entry": _generate_ledger(rng),
        "account_wide": [
            (account_id, *_generate_account(rng))
            for account_id in [-21, 0, 120, 1200, *range(1, 25)]
        ],
        "account_delta": _with_duplicates(
            rng, [_generate_account_change(rng, change_id) for change_id in range(40)]
        ),
        "emp": [_generate_employee(rng, employee_id) for employee_id in range(80)],
        "dept": [(20, "Sales", "Ash"), (30, None, None), (50, "Idle", "Elm")],
        "salgrade": [
            (1, -50.0, 1000.0),
            (2, 900.0, 3000.0),
            (3, 3000.0, 1e300),
            (4, 5.0, None),
            (5, 9.0, 1.0),
        ],
    }


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_actions(rng: Random) -> list[dict]:
    choice, rows = rng.choice, []
    for session_id in [None, "", *(f"{i:02x}" for i in range(60))]:
        time = _BEFORE_MIDNIGHT + timedelta(hours=choice([0, 0, 2, 3, 26, 200]))
        user_id = choice([*range(12), None])
        is_bot = session_id in ("04", "05")
        for _ in range(150 if is_bot else choice([1, 2, 4, 9, 20])):
            time += timedelta(seconds=choice([0, 1, 5] if is_bot else _GAP_SECONDS))
            row = {
                "date": str(time.date() + timedelta(days=choice([0] * 9 + [2]))),
                "user_id": 3 if is_bot else choice([user_id] * 8 + [None, 9]),
                "session_id": session_id,
                "page_id": choice([0, 1, 1, 2, None]),
                "action_time": choice(
                    [str(time), f"{time:%Y-%m-%d} {time.hour}:{time:%M:%S}"] * 5
                    + [choice(_INVALID_TIMESTAMPS)]
                ),
                "search_keyword": choice(
                    [None, "", choice(_KEYWORDS + _UNSERIALIZABLE_KEYWORDS)]
                ),
            }
            if rng.random() < 0.6:
                row["click_category_id"] = choice([0, 1, 12, -4, None, *range(14)])
                row["click_product_id"] = choice([0] * 30 * is_bot + [None, *range(16)])
            for action_type in ("order", "pay"):
                if rng.random() < 0.25:
                    row |= {
                        f"{action_type}_category_ids": choice(_ID_LISTS),
                        f"{action_type}_product_ids": choice(_ID_LISTS),
                    }
            rows.append(row)
    for time in ("1969-12-31 23:59:59", "1970-01-01 0:00:01"):
        rows.append(
            {
                **rows[-1],
                "session_id": "unset-clock",
                "action_time": time,
                "click_category_id": 1,
            }
        )
    return _with_duplicates(rng, rows)


def _generate_log_lines(rng: Random, actions: list[dict]) -> list[tuple]:
    corruptions = [
        {"date": "2024-02-30"},
        {"date": None},
        {"user_id": "1.5"},
        {"page_id": ""},
        {"date": "2025-01-01"},
    ]
    lines = [log_line(row | rng.choice([{}] * 15 + corruptions)) for row in actions]
    lines += [
        "",
        lines[0],
        lines[1] + lines[2],
        lines[3][:20],
        lines[4].replace("\x01", "\t"),
    ]
    rows = [
        (f"file{i % 3}", i // 3, _BEFORE_MIDNIGHT + timedelta(minutes=i), line)
        for i, line in enumerate(lines)
    ]
    return _with_duplicates(rng, rows)


def _generate_guarantees(rng: Random) -> list[tuple]:
    choice = rng.choice
    edges = [
        (choice([None, *range(-3, 30)]), choice([None, *range(-3, 30)]))
        for _ in range(45)
    ]
    edges += [(choice(range(98, 104)), choice(range(98, 104))) for _ in range(22)]
    edges += [
        (5, 100),
        (200, 200),
        (300, 301),
        (301, 300),
        (400, 300),
        (400, 99),
        (500, None),
    ]

    def random_name(code: int | None) -> str | None:
        return choice([f"firm {code}", f"firm {code}", f"FIRM {code}", "", None])

    return _with_duplicates(
        rng,
        [
            (
                src,
                random_name(src),
                dst,
                random_name(dst),
                choice([None, 0.0, -5.0, 10.5, 200.0]),
            )
            for src, dst in edges
        ],
    )


def _generate_ledger(rng: Random) -> list[tuple]:
    choice = rng.choice
    return _with_duplicates(
        rng,
        [
            (
                choice(["01", "02"] * 9 + [None]),
                choice(["a", "a", "a", "b", ""] * 4 + [None]),
                choice(["贷", "借"] * 9 + ["贷 ", None]),
                choice([0.0, 0.29, 0.29, 0.58] * 5 + [-0.29, None]),
                choice([-0.29, 0.0, 0.29, 0.58, 0.87] * 4 + [None]),
                choice(
                    ["20231231", "20240101", "20240229", "20240310"] * 6
                    + ["20230229", "2024011", "", None]
                ),
                choice(
                    ["0", "000000", "93005", "093005", "235959", "256100"] * 4
                    + ["1234567", "-1", "", None]
                ),
            )
            for _ in range(400)
        ],
    )


def _generate_account(rng: Random) -> tuple:
    choice = rng.choice
    holder_name = choice(["firm 100", "firm 101", "firm 300", "FIRM 300", "", None])
    return (
        choice(["X1", "", None]),
        choice(["01", "02", None]),
        holder_name,
        choice(["a", "b", "z", None]),
        choice(["北", None]),
    )


def _generate_account_change(rng: Random, change_id: int) -> tuple:
    is_deleted = rng.random() < 0.3
    changed_at = _BEFORE_MIDNIGHT + timedelta(hours=rng.randrange(4))
    return (
        change_id,
        changed_at,
        is_deleted,
        rng.randrange(15, 30),
        *([None] * 5 if is_deleted else _generate_account(rng)),
    )


def _generate_employee(rng: Random, employee_id: int) -> tuple:
    choice = rng.choice
    return (
        employee_id,
        choice(
            [
                "Ada",
                "ada",
                " Bo",
                "Sandra!",
                "sept😀ém",
                "Ärne",
                "王芳",
                "a,b",
                "",
                None,
            ]
        ),
        choice(["职员", "职员", "职员 ", "Clerk", "clerk", None]),
        choice(
            [
                None,
                999,
                employee_id,
                *[choice(range(80))] * 4,
                *[choice(range(employee_id + 1))] * 16,
            ]
        ),
        choice([_BEFORE_MIDNIGHT.date(), None]),
        choice([None, -10.05, 0.0, 0.15, 900.0, 950.0, 1000.0, 3000.0, 3000.15, 4e9]),
        choice([None, 0.0, -0.4, -2.5, 2.5, 570.0, 601.0, 9999999999.5]),
        choice([10, 10, 20, 30, 40, None]),
    )

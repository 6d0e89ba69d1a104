"""Boundary tests for the time-based operators, using events that span their time buckets."""

from datetime import date

from sessionlens.operators import funnel, orders, pages, searches, traffic
from tests.comparing import assert_rows_equal
from tests.rows import make_action, timestamp_at, make_df

HOUR, DAY = 3600, 86400

SEARCH = {"search_keyword": "tea"}
CLICK = {"click_category_id": 0}
ORDER_FIELDS = {"order_category_ids": "1", "order_product_ids": "5"}
PAYMENT_FIELDS = {"pay_category_ids": "1", "pay_product_ids": "5"}


def make_actions_df(spark, rows):
    return make_df(spark, "user_visit_action", rows)


def test_page_transitions_span_idle_hours(spark):
    views = [(HOUR - 1, 2), (HOUR - 1, 1), (HOUR - 1, 1), (9 * HOUR, 3)]
    actual = pages.compute_transition_stats(
        make_actions_df(
            spark, [make_action("s", second, page_id=page) for second, page in views]
        )
    )
    expected = [
        (1, 1, 1, 0.5, 0.0),
        (1, 2, 1, 0.5, 0.0),
        (2, 3, 1, 1.0, 8.0 * HOUR + 1),
        (3, None, 1, 1.0, None),
    ]
    assert_rows_equal(actual, expected)


def test_funnel_requires_ordered_stages_but_allows_equal_timestamps(spark):
    sessions = {
        "all at once": [
            (5, PAYMENT_FIELDS),
            (5, ORDER_FIELDS),
            (5, CLICK),
            (5, SEARCH),
        ],
        "over days": [
            (0, CLICK),
            (1, SEARCH),
            (HOUR, PAYMENT_FIELDS),
            (2 * HOUR, CLICK),
            (DAY, ORDER_FIELDS),
            (3 * DAY, PAYMENT_FIELDS),
        ],
        "pays too early": [
            (0, SEARCH),
            (1, CLICK),
            (2, PAYMENT_FIELDS),
            (HOUR, ORDER_FIELDS),
        ],
        "never searches": [(0, CLICK), (1, ORDER_FIELDS), (2, PAYMENT_FIELDS)],
    }
    rows = [
        make_action(session_id, second, **fields)
        for session_id, events in sessions.items()
        for second, fields in events
    ]
    assert_rows_equal(
        funnel.compute_daily_funnel(make_actions_df(spark, rows)),
        [(date(2024, 3, 1), 4, 3, 3, 3, 2)],
    )


def test_gap_of_exactly_30_minutes_does_not_split_visit(spark):
    rows = [
        make_action("a", 10),
        make_action("b", 1810),
        make_action("a", 3610),
        make_action(None, 5411),
    ]
    assert_rows_equal(
        traffic.sessionize_visits(make_actions_df(spark, rows)),
        [
            (1, 1, timestamp_at(10), timestamp_at(3610), 3, 2),
            (1, 2, timestamp_at(5411), timestamp_at(5411), 1, 0),
        ],
    )


def test_peak_concurrency_treats_session_end_as_inclusive(spark):
    rows = [
        make_action("long", 0),
        make_action("long", DAY),
        make_action("meets", DAY),
        make_action("misses", DAY + 1),
    ]
    assert_rows_equal(
        traffic.compute_hourly_peak_concurrency(make_actions_df(spark, rows)),
        [
            (timestamp_at(0), 1, 1, timestamp_at(0)),
            (timestamp_at(DAY), 2, 2, timestamp_at(DAY)),
        ],
    )


def test_detects_burst_across_hour_boundary(spark):
    def make_burst(session_id, last_offset):
        return [
            make_action(session_id, HOUR - 1 + offset)
            for offset in [0, 0, 30, last_offset]
        ]

    bot_sessions = traffic.detect_bot_sessions(
        make_actions_df(spark, make_burst("fast", 59) + make_burst("slow", 60)),
        min_actions=3,
    )
    assert_rows_equal(bot_sessions, [("fast", 1, 3, 3, timestamp_at(HOUR - 1))])


def test_click_is_attributed_to_latest_search_without_lookback_limit(spark):
    rows = [
        make_action("s", 0, **CLICK),
        make_action("s", 1, search_keyword="b", **CLICK),
        make_action("s", 1, search_keyword="a"),
        make_action("s", DAY + 1, **CLICK),
        make_action("other", 2, **CLICK),
    ]
    assert_rows_equal(
        searches.attribute_clicks(make_actions_df(spark, rows)),
        [(None, 0, 2, 2, None), ("a", 0, 2, 1, DAY / 2)],
    )


def test_payment_deadline_is_inclusive(spark):
    rows = [
        make_action("s", second, **ORDER_FIELDS)
        for second in (DAY - 2, DAY - 1, DAY - 1, 2 * DAY - 1, 2 * DAY)
    ]
    rows += [
        make_action("later", 2 * DAY - 1, **PAYMENT_FIELDS),
        make_action("s", DAY, user_id=2, **PAYMENT_FIELDS),
    ]
    assert_rows_equal(
        orders.summarize_unpaid_by_product(make_actions_df(spark, rows)),
        [(5, 4, 2, DAY / 2)],
    )

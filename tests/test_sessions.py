from collections import Counter
from datetime import date

import pytest

from sessionlens.jobs.session_table import DailySessionTable, write_session_table
from sessionlens.operators import sessions
from sessionlens.operators.actions import clear_click_placeholder
from tests.comparing import assert_rows_equal
from tests.rows import make_action, timestamp_at, make_df

HOUR, DAY = 3600, 86400


def make_actions_df(spark, rows):
    return make_df(spark, "user_visit_action", rows)


def make_session_starts_df(spark, offsets_seconds):
    rows = [
        (f"s{index}", timestamp_at(offset))
        for index, offset in enumerate(offsets_seconds)
    ]
    return make_df(spark, {"session_id": "string", "start_time": "timestamp_ntz"}, rows)


def test_rollup_keeps_values_that_are_substrings_of_others(spark):
    rows = [
        make_action(
            "s", DAY + 5, user_id=None, search_keyword="tea pot", click_category_id=12
        ),
        make_action("s", DAY - 5, user_id=4, search_keyword="tea", click_category_id=1),
        make_action(
            "s", user_id=0, action_time="broken", search_keyword="", click_category_id=0
        ),
        make_action("s", DAY, search_keyword="tea", click_category_id=2),
        make_action("timeless", user_id=None, action_time=None),
        make_action(None),
    ]
    expected = [
        (
            "s",
            0,
            timestamp_at(DAY - 5),
            timestamp_at(DAY + 5),
            10,
            4,
            "tea,tea pot",
            "0,1,2,12",
        ),
        ("timeless", None, None, None, None, 1, "", ""),
    ]
    assert_rows_equal(sessions.roll_up(make_actions_df(spark, rows)), expected)


def test_bucket_bounds_are_inclusive(spark):
    durations = [
        None,
        0,
        1,
        3,
        4,
        6,
        7,
        9,
        10,
        30,
        31,
        60,
        61,
        180,
        181,
        600,
        601,
        1800,
        1801,
        10**9,
    ]
    step_lengths = [1] * 9 + [3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 10**9]
    sessions_df = make_df(
        spark,
        {"visit_length": "bigint", "step_length": "bigint"},
        zip(durations, step_lengths, strict=True),
    )

    counters = dict(sessions.counters(sessions_df).collect())
    assert (counters.pop("session_count"), counters.pop("1_3")) == (20, 10)
    assert list(counters.values()) == [2] * 14
    assert_rows_equal(
        sessions.compute_bucket_shares(sessions_df), [(20, *[0.1] * 9, 0.5, *[0.1] * 5)]
    )
    assert_rows_equal(
        sessions.compute_bucket_shares(sessions_df.limit(0)), [(0, *[None] * 15)]
    )


def test_counters_collected_during_write_match_output_table(spark, tmp_path):
    rows = [
        make_action(session_id, offset)
        for session_id, offset in zip("aabbccd", [0, 1, 0, 3, 0, 4, 0])
    ]
    counters = write_session_table(
        make_actions_df(spark, rows), str(tmp_path / "sessions")
    )
    assert counters == dict(
        sessions.counters(spark.read.parquet(str(tmp_path / "sessions"))).collect()
    )
    assert +Counter(counters) == {"session_count": 4, "1s_3s": 2, "4s_6s": 1, "1_3": 4}


def test_click_placeholder_is_replaced_with_null(spark):
    rows = [
        make_action("s", click_category_id=category, click_product_id=product)
        for category, product in [(0, 0), (0, 5)]
    ]
    cleaned_df = clear_click_placeholder(make_actions_df(spark, rows), 0)
    assert_rows_equal(
        cleaned_df.select("click_category_id", "click_product_id"),
        [(None, None), (0, 5)],
    )


class TestDailySessionTable:
    FIRST_DAY = [
        make_action("over-midnight", DAY - 1, user_id=None),
        make_action("done", 5),
        make_action("late", 60),
    ]
    SECOND_DAY = [
        make_action("over-midnight", DAY + 1),
        make_action("late", 10, date="2024-03-02"),
        make_action("new", DAY),
    ]
    MERGED = [
        (
            "over-midnight",
            1,
            timestamp_at(DAY - 1),
            timestamp_at(DAY + 1),
            2,
            2,
            "updated",
        ),
        ("late", 1, timestamp_at(10), timestamp_at(60), 50, 2, "updated"),
        ("done", 1, timestamp_at(5), timestamp_at(5), 0, 1, "unchanged"),
        ("new", 1, timestamp_at(DAY), timestamp_at(DAY), 0, 1, "inserted"),
    ]

    @pytest.fixture
    def table(self, spark, tmp_path):
        table = DailySessionTable(spark, str(tmp_path))
        table.merge(make_actions_df(spark, self.FIRST_DAY), date(2024, 3, 1))
        return table

    def test_merge_is_incremental_and_idempotent(self, spark, table):
        for day in (2, 2, 1):
            table.merge(make_actions_df(spark, self.SECOND_DAY), date(2024, 3, day))
            assert_rows_equal(table.read(), self.MERGED)

    def test_uncommitted_merge_is_ignored_and_can_be_retried(
        self, spark, table, tmp_path
    ):
        original_rows = table.read().collect()
        table.merge(make_actions_df(spark, self.SECOND_DAY), date(2024, 3, 2))
        next(tmp_path.glob("*-changes/_SUCCESS")).unlink()
        assert_rows_equal(table.read(), original_rows)
        table.merge(make_actions_df(spark, self.SECOND_DAY), date(2024, 3, 2))
        assert_rows_equal(table.read(), self.MERGED)

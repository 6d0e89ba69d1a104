"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from sessionlens.operators.estimates import find_frequent_keywords
from sessionlens.queries import estimates, shared_sql
from tests.comparing import connect_duckdb

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_with_exact_rows(actual, sql, data_dir, key_length):
    """Return the (actual, exact) values for each key, asserting that both results have the same keys."""
    exact = {
        row[:key_length]: row[key_length:]
        for row in connect_duckdb(data_dir).sql(sql).fetchall()
    }
    rows = actual.collect()
    assert len(rows) == len(exact) and {row[:key_length] for row in rows} == set(exact)
    return [(row[key_length:], exact[row[:key_length]]) for row in rows]


def assert_count_and_estimates(pairs, tolerance):
    for (count, *estimated), (exact_count, *exact) in pairs:
        assert count == exact_count
        assert estimated == pytest.approx(exact, rel=tolerance, abs=1)
        assert [value == 0 for value in estimated] == [value == 0 for value in exact]


def test_daily_audience(spark, data_dir):
    sql = """
        SELECT date, count(*), count(DISTINCT user_id), count(DISTINCT session_id), count(DISTINCT click_product_id)
        FROM user_visit_action GROUP BY ROLLUP (date)"""
    assert_count_and_estimates(
        pair_with_exact_rows(
            estimates.approx_daily_audience(spark, data_dir), sql, data_dir, 1
        ),
        0.03,
    )


def test_weekly_reach(spark, data_dir):
    sql = f"""
        WITH {shared_sql.ACTIONS_CTE},
        clicks AS (SELECT click_category_id AS category, ts::DATE AS day, user_id
                   FROM actions WHERE user_id IS NOT NULL)
        SELECT category, today, count(*) FILTER (day = today), count(DISTINCT user_id) FILTER (day = today),
               count(DISTINCT user_id)
        FROM (SELECT DISTINCT category, day AS today FROM clicks) JOIN clicks USING (category)
        WHERE day BETWEEN today - 6 AND today GROUP BY ALL"""
    assert_count_and_estimates(
        pair_with_exact_rows(
            estimates.approx_category_weekly_reach(spark, data_dir), sql, data_dir, 2
        ),
        0.03,
    )


def test_session_quantiles(spark, data_dir):
    sql = f"""
        WITH {shared_sql.SESSIONS_CTE}
        SELECT start_time::DATE, measure, list(value ORDER BY value)
        FROM sessions UNPIVOT (value FOR measure IN (visit_length, step_length))
        WHERE start_time IS NOT NULL GROUP BY ALL"""
    for (count, *quantiles), (values,) in pair_with_exact_rows(
        estimates.approx_session_quantiles(spark, data_dir), sql, data_dir, 2
    ):
        assert count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in values
            assert bisect_left(values, value) <= (probability + 0.001) * count + 1
            assert bisect_right(values, value) >= (probability - 0.001) * count - 1


def test_frequent_keywords(spark, data_dir):
    sql = "SELECT search_keyword, count(*) FROM user_visit_action WHERE search_keyword <> '' GROUP BY ALL"
    exact = dict(connect_duckdb(data_dir).sql(sql).fetchall())
    total = sum(exact.values())
    actual = estimates.approx_frequent_keywords(spark, data_dir).collect()

    assert {row.keyword for row in actual} >= {
        keyword for keyword, count in exact.items() if count >= 0.002 * total
    }
    for keyword, searches, total_searches in actual:
        assert total_searches == total
        assert exact[keyword] >= 0.0015 * total
        assert abs(searches - exact[keyword]) <= 0.0005 * total


def test_finds_keywords_at_threshold_when_long_tail_exceeds_sketch_capacity(spark):
    searches = spark.range(0, 500_000, 1, 6).selectExpr(
        "string(IF(id % 500 < 40, id % 500, id)) AS search_keyword"
    )
    actual = find_frequent_keywords(searches).collect()
    assert {int(row.keyword) for row in actual} == set(range(40))
    assert all(1000 <= row.searches <= 1125 for row in actual)

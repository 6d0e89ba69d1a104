"""Test every built-in query against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import pytest

from sessionlens.queries.accounts import SPLIT_KEYS
from sessionlens.queries.index import all_queries, get_reference_sql
from tests.comparing import assert_matches_sql

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since on tables this small each one mostly waits for Spark."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark.newSession(), data_dir),
            get_reference_sql(QUERIES[name]),
            data_dir,
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir", "empty_dir"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_sql_accepts_empty_tables(spark, empty_dir, name):
    region_bounds = enumerate(pairwise([None, *SPLIT_KEYS, None]))
    expected = {
        "approx_daily_audience": [(None, 0, 0, 0, 0)],
        "cell_region_load_job": [
            (region, *key_range, 0, None, None, 0, 0, 0)
            for region, key_range in region_bounds
        ],
    }.get(name, [])
    assert sorted(QUERIES[name](spark, empty_dir).collect()) == expected

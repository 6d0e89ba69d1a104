"""Test duplicate detection on large, wide datasets without a full shuffle."""

import pytest

from sessionlens.jobs.action_load import action_table
from sessionlens.plans.repeats import DuplicateKeyFilter
from sessionlens.sources.schemas import ACTION_SCHEMA
from sessionlens.streaming.ingest import DistinctActions
from tests.comparing import assert_rows_equal
from tests.plans import count_shuffled_rows
from tests.rows import make_action, make_df

# These rows differ, but their hashes collide because the hash function skips nulls.
NEAR_DUPLICATE_ACTIONS = [
    make_action("s", click_category_id=7),
    make_action("s", click_product_id=7),
]


def make_page_views_df(spark, start, end):
    """Return one page view per user ID in [start, end), all on the same date."""
    column_exprs = {
        "date": "'2024-03-01'",
        "user_id": "id",
        "action_time": "'2024-03-01 00:00:00'",
    }
    columns = (
        f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in ACTION_SCHEMA.items()
    )
    return spark.range(start, end).selectExpr(*columns)


def test_duplicate_key_filter_handles_nulls_and_narrower_types(spark):
    df = make_df(spark, {"key": "int"}, [(None,), (None,), (1,), (1,), (2,)])
    duplicate_filter = DuplicateKeyFilter(df.selectExpr("bigint(key) AS key"), ["key"])
    assert_rows_equal(duplicate_filter.suspects(df), [(None,), (None,), (1,), (1,)])
    assert_rows_equal(duplicate_filter.singles(df), [(2,)])


def test_large_batch_shuffles_only_candidate_duplicates(
    spark, tmp_path, like_a_cluster
):
    table = action_table(spark, str(tmp_path / "actions"))
    table.append(make_page_views_df(spark, 0, 50_000))

    new_row_stats = table.missing(
        make_page_views_df(spark, 49_900, 300_000)
    ).selectExpr("count(*)", "min(user_id)")

    assert new_row_stats.collect() == [(250_000, 50_000)]
    assert count_shuffled_rows(new_row_stats) < 5000


def test_large_batch_deduplication_is_idempotent(spark, tmp_path):
    job = DistinctActions(spark, str(tmp_path))
    near_duplicates = make_df(spark, ACTION_SCHEMA, NEAR_DUPLICATE_ACTIONS * 2)
    job.apply(
        make_page_views_df(spark, 0, 100).union(
            make_df(spark, ACTION_SCHEMA, NEAR_DUPLICATE_ACTIONS[:1])
        ),
        0,
    )
    for _ in range(2):
        job.apply(
            make_page_views_df(spark, 50, 210_000)
            .union(make_page_views_df(spark, 90, 200))
            .union(near_duplicates),
            1,
        )
        assert job.result().count() == job.result().distinct().count() == 210_002

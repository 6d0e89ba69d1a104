from sessionlens.operators.quality import audit
from tests.plans import count_shuffled_rows
from tests.rows import make_df
from tests.test_repeats import NEAR_DUPLICATE_ACTIONS, make_page_views_df


def test_only_duplicate_candidates_are_compared_in_full(spark, like_a_cluster):
    actions = (
        make_page_views_df(spark, 0, 50_000)
        .union(make_page_views_df(spark, 0, 30))
        .union(make_page_views_df(spark, 0, 10))
    )
    actions = actions.withColumnsRenamed(
        {"user_id": "page", "page_id": "user_id"}
    ).withColumnRenamed("page", "page_id")
    actions = actions.unionByName(
        make_df(spark, "user_visit_action", NEAR_DUPLICATE_ACTIONS)
    )

    report = audit(
        actions, make_df(spark, "user_info", []), make_df(spark, "product_info", [])
    )

    assert report.collect() == [
        ("2024-03-01", 50_042, 40, 50_040, 50_040, 2, 1, 0, 0, 0)
    ]
    assert count_shuffled_rows(report) < 1000

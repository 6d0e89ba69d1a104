from sessionlens.queries.catalogue import daily_sales_job
from tests.comparing import assert_rows_equal
from tests.rows import make_action, write_tables

SECONDS_PER_DAY = 86400
PRODUCTS = [
    (1, "tea", '{"brand": "Elm", "product_status": 1, "price": 2.5}'),
    (2, "pot", '[{"brand": "Elm", "product_status": 1}, {"brand": "Ash", "price": 9}]'),
]


def test_daily_sales_aggregates_units_values_and_buyers(spark, tmp_path):
    duplicate_action = make_action(
        "a", order_product_ids="1,1,x,2", pay_product_ids="1"
    )
    actions = [
        *(duplicate_action, duplicate_action),
        make_action(None, user_id=None, pay_product_ids="2,01"),
        make_action("b", user_id=2, order_product_ids="1", click_product_id=2),
        make_action("c", user_id=3, pay_product_ids="99"),
    ]
    data_dir = write_tables(tmp_path, user_visit_action=actions, product_info=PRODUCTS)
    expected = [
        ("2024-03-01", "Elm", 1, 4, 3, 7.5, 5.0, 1, 1),
        ("2024-03-01", None, None, 0, 1, 0.0, 0.0, 1, 1),
    ]
    assert_rows_equal(daily_sales_job(spark, data_dir), expected)


def test_rerun_overwrites_only_input_dates_including_those_without_sales(
    spark, tmp_path
):
    def run_job(name, actions):
        data_dir = write_tables(
            tmp_path / name, user_visit_action=actions, product_info=PRODUCTS
        )
        return (
            daily_sales_job(spark, data_dir, str(tmp_path / "out"))
            .select("date", "paid_units")
            .collect()
        )

    run_job(
        "first",
        [
            make_action("a", day * SECONDS_PER_DAY, pay_product_ids="1")
            for day in range(3)
        ],
    )
    actual = run_job(
        "second",
        [
            make_action("a", SECONDS_PER_DAY, pay_product_ids="1,1"),
            make_action("a", 2 * SECONDS_PER_DAY),
        ],
    )
    assert_rows_equal(actual, [("2024-03-01", 1), ("2024-03-02", 2)])

from sessionlens.operators import staff
from tests.comparing import assert_rows_equal
from tests.rows import make_df

INFINITY = float("inf")


def make_employees_df(spark, column, values):
    return make_df(
        spark,
        "emp",
        [{"empno": empno, column: value} for empno, value in enumerate(values)],
    )


def test_salary_range_join_matches_brute_force(spark):
    salaries = [
        None,
        -1e308,
        -7.5,
        -0.01,
        0.0,
        0.01,
        1.0,
        999.99,
        1000.0,
        1000.01,
        1500.0,
        1e308,
    ]
    bounds = [*salaries, -INFINITY, INFINITY]
    bands = list(enumerate((low, high) for low in bounds for high in bounds))
    grades_df = make_df(spark, "salgrade", [(grade, *band) for grade, band in bands])
    expected = [
        (empno, grade)
        for empno, salary in enumerate(salaries)
        for grade, (low, high) in bands
        if None not in (low, salary, high) and low < salary < high
    ]
    assert_rows_equal(
        staff.with_grades(make_employees_df(spark, "sal", salaries), grades_df).select(
            "empno", "grade"
        ),
        expected,
    )


def test_pay_figures_round_half_away_from_zero_and_return_null_on_overflow(spark):
    rates_df = staff.compute_pay_figures(
        make_employees_df(spark, "sal", [3000.15, -0.15, 3e9, None])
    )
    assert [str(row.daily_rate) for row in rates_df.collect()] == [
        "100.01",
        "-0.01",
        "None",
        "None",
    ]
    commissions_df = staff.compute_pay_figures(
        make_employees_df(spark, "comm", [None, -0.4, -2.5, 9999999999.4, 9999999999.5])
    )
    assert [row.comm_text for row in commissions_df.collect()] == [
        "0",
        "0",
        "-3",
        "9999999999",
        None,
    ]


def test_applies_custom_screening_rules(spark):
    screened_df = staff.apply_screening_rules(
        make_employees_df(spark, "ename", ["Ann", "ann", None]),
        {"lower": "ename = lower(ename)"},
    )
    assert_rows_equal(screened_df, [("lower", 1, "ann", None)])

"""Reports on the staff table."""

import sys
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    flatten,
    floor,
    isnull,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from sessionlens.graph.forests import resolve_chains
from sessionlens.plans.ordered import top_per_group

# Chinese labels used in the staff table and its reports: the clerk job title, commission status and
# department size.
CLERK = "职员"
WITH_COMMISSION = "有奖金"
WITHOUT_COMMISSION = "没有奖金"
LARGE_DEPARTMENT = "人数较多"
SMALL_DEPARTMENT = "人数较少"

# Default screening rules, as SQL predicates keyed by rule name.
SCREENING_RULES = {
    "dept_30": "deptno = 30",
    "clerk": f"job = '{CLERK}'",
    "comm_over_sal": "comm > sal",
    "comm_over_60pct": "comm > sal * 0.6D",
    "name_has_a": "ename LIKE '%A%'",
    "name_starts_abs": "ename LIKE ANY ('A%', 'B%', 'S%')",
    "name_length_7": "length(ename) = 7",
    "name_without_r": "ename NOT LIKE '%r%'",
}

DAYS_PER_MONTH = 30


def apply_screening_rules(
    staff: DataFrame, rules: Mapping[str, str] = SCREENING_RULES
) -> DataFrame:
    """Return one row per rule and matching employee in a single scan. A rule that evaluates to null does not match."""
    matches = array(*(when(expr(predicate), name) for name, predicate in rules.items()))
    return staff.select(
        explode(matches).alias("screen"), "empno", "ename", "deptno"
    ).filter("screen IS NOT NULL")


def compute_pay_figures(staff: DataFrame) -> DataFrame:
    """Compute each employee's daily rate, commission as an integer string, and commission label.

    Values that overflow become null.
    """
    daily_rate = col("sal").try_cast("decimal(28, 16)") / DAYS_PER_MONTH
    commission = coalesce("comm", lit(0.0)).try_cast("decimal(10, 0)")
    return staff.select(
        "empno",
        "ename",
        daily_rate.try_cast("decimal(10, 2)").alias("daily_rate"),
        commission.cast("string").alias("comm_text"),
        _commission_label(),
    )


def join_departments(
    staff: DataFrame, departments: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join employees to departments using any Spark join type, with the employee columns first."""
    joined = staff.join(departments, "deptno", how)
    return joined.select(*dict.fromkeys(staff.columns + joined.columns))


def with_grades(staff: DataFrame, grades: DataFrame) -> DataFrame:
    """Join employees to every salary band that contains their salary, with both bounds exclusive.

    Bands and salaries are assigned to logarithmic bins, which turns the range join into an equi-join. Joining
    on the inequality alone would compare every employee with every band.
    """
    bins = sequence(_grid_cell(col("losal")), _grid_cell(col("hisal")))
    binned_grades = grades.filter("losal < hisal").withColumn("cell", explode(bins))
    binned_staff = staff.withColumn("cell", _grid_cell(col("sal")))
    return (
        binned_staff.join(binned_grades, "cell")
        .filter("losal < sal AND sal < hisal")
        .drop("cell")
    )


def build_grade_report(
    staff: DataFrame,
    departments: DataFrame,
    grades: DataFrame,
    job: str = CLERK,
    deptno: int = 10,
) -> DataFrame:
    """Report the grade, department name and commission label of employees in the given job and department."""
    filtered_staff = staff.filter((col("job") == job) & (col("deptno") == deptno))
    return with_grades(
        join_departments(filtered_staff, departments, "left"), grades
    ).select("empno", "ename", "sal", "grade", "deptno", "dname", _commission_label())


def department_summary(staff: DataFrame, large_threshold: int = 5) -> DataFrame:
    """Return each department's head count, size label, distinct job count and employee names in code point order.

    Names are pre-aggregated, so only distinct names are shuffled to the task that builds a department's row.
    """
    head_count = F.sum("count")
    name_counts = sort_array(
        collect_list(struct("ename", col("count").cast("int").alias("count")))
    )
    names = flatten(
        transform(
            name_counts, lambda entry: array_repeat(entry["ename"], entry["count"])
        )
    )
    counts_by_name = staff.groupBy("deptno", "ename").count()
    job_counts = staff.groupBy("deptno").agg(
        count_distinct("job").alias("jobs"), lit(0).alias("count")
    )
    return (
        counts_by_name.unionByName(job_counts, allowMissingColumns=True)
        .groupBy("deptno")
        .agg(
            head_count.alias("head_count"),
            when(head_count >= large_threshold, LARGE_DEPARTMENT)
            .otherwise(SMALL_DEPARTMENT)
            .alias("size_label"),
            F.sum("jobs").alias("distinct_jobs"),
            array_join(names, ",").alias("names"),
        )
    )


def get_lowest_paid(staff: DataFrame, limit: int = 20) -> DataFrame:
    """Return the ``limit`` lowest-paid employees. Null salaries rank last; ties are broken by ascending ``empno``."""
    lowest_paid = top_per_group(staff, [], [asc_nulls_last("sal"), "empno"], limit)
    return lowest_paid.select("position", "empno", "ename", "sal")


def resolve_reporting_lines(staff: DataFrame) -> DataFrame:
    """Resolve each employee's top-level manager, depth in the hierarchy and team size.

    ``status`` is ``rooted`` if the reporting line ends at an employee with no manager, ``dangling`` if it ends at
    one whose manager is not in the table, and ``loop`` if it reaches a cycle.
    """
    chains = resolve_chains(staff.selectExpr("empno AS id", "mgr AS parent"))
    status = (
        when(isnull("top"), "loop")
        .when(col("dangling"), "dangling")
        .otherwise("rooted")
    )
    return chains.select(
        col("id").alias("empno"),
        status.alias("status"),
        col("top").alias("top_empno"),
        col("depth").cast("int"),
        col("descendants").alias("team_size"),
    )


def _commission_label() -> Column:
    return (
        when(isnull("comm"), WITHOUT_COMMISSION)
        .otherwise(WITH_COMMISSION)
        .alias("bonus_label")
    )


def _grid_cell(amount: Column) -> Column:
    """Return a logarithmic bin index that is non-decreasing in ``amount``. About 8,000 bins cover all doubles."""
    magnitude = floor(4 * log2(1 + least(F.abs(amount), lit(sys.float_info.max))))
    return when(amount < 0, -magnitude).otherwise(magnitude)

"""Reports on employees, departments and salary grades."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import staff
from sessionlens.sources.tables import read_table

_LABEL = "if(comm IS NULL, '没有奖金', '有奖金') AS bonus_label"


def staff_screens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees matching each screening rule (numeric filters, column comparisons and name patterns)."""
    return staff.apply_screening_rules(read_table(spark, data_dir, "emp"))


STAFF_SCREENS_SQL = """
SELECT screen, empno, ename, deptno
FROM (SELECT empno, ename, deptno,
             deptno = 30 AS dept_30, job = '职员' AS clerk,
             comm > sal AS comm_over_sal, comm > sal * 0.6::DOUBLE AS comm_over_60pct,
             contains(ename, 'A') AS name_has_a, regexp_matches(ename, '^[ABS]') AS name_starts_abs,
             length(ename) = 7 AS name_length_7, NOT contains(ename, 'r') AS name_without_r
      FROM emp)
UNPIVOT (passes FOR screen IN (COLUMNS(* EXCLUDE (empno, ename, deptno)))) WHERE passes
"""


def staff_pay_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's daily rate, commission as an integer string, and commission label."""
    return staff.compute_pay_figures(read_table(spark, data_dir, "emp"))


STAFF_PAY_FIGURES_SQL = f"""
SELECT empno, ename,
       try_cast(sign(sal) * ((millionths + 150000) // 300000) / 100 AS DECIMAL(10, 2)) AS daily_rate,
       try_cast(round(coalesce(comm, 0)) AS DECIMAL(10, 0))::VARCHAR AS comm_text, {_LABEL}
FROM (SELECT *, try_cast(abs(sal) * 1e6 AS BIGINT) AS millionths FROM emp)
"""


def staff_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with a matching department, including its name and location."""
    return _join_staff_departments(spark, data_dir, "inner")


STAFF_WITH_DEPARTMENT_SQL = "SELECT emp.*, dname, loc FROM emp JOIN dept USING (deptno)"


def staff_in_known_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with a matching department, keeping only the employee columns."""
    return _join_staff_departments(spark, data_dir, "left_semi")


STAFF_IN_KNOWN_DEPARTMENTS_SQL = (
    "SELECT * FROM emp WHERE deptno IN (SELECT deptno FROM dept)"
)


def staff_without_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with no match in the department table."""
    return _join_staff_departments(spark, data_dir, "left_anti")


STAFF_WITHOUT_DEPARTMENT_SQL = (
    "SELECT * FROM emp WHERE NOT EXISTS (FROM dept WHERE dept.deptno = emp.deptno)"
)


def staff_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all employees, with their department name and location where available."""
    return _join_staff_departments(spark, data_dir, "left")


STAFF_DIRECTORY_SQL = "SELECT emp.*, dname, loc FROM emp LEFT JOIN dept USING (deptno)"


def staff_salary_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join employees to salary grades on the salary range, with both bounds exclusive."""
    graded_df = staff.with_grades(
        read_table(spark, data_dir, "emp"), read_table(spark, data_dir, "salgrade")
    )
    return graded_df.select("empno", "ename", "sal", "grade", "losal", "hisal")


STAFF_SALARY_GRADES_SQL = """
SELECT empno, ename, sal, grade, losal, hisal FROM emp JOIN salgrade ON losal < sal AND sal < hisal
"""


def graded_staff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clerks in department 10 with their salary grade, department name and commission label."""
    return staff.build_grade_report(
        *(read_table(spark, data_dir, name) for name in ("emp", "dept", "salgrade"))
    )


GRADED_STAFF_REPORT_SQL = f"""
SELECT empno, ename, sal, grade, deptno, dname, {_LABEL}
FROM emp LEFT JOIN dept USING (deptno) JOIN salgrade ON losal < sal AND sal < hisal
WHERE job = '职员' AND deptno = 10
"""


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's headcount, size label, distinct job count and employee names."""
    return staff.department_summary(read_table(spark, data_dir, "emp"))


DEPARTMENT_SUMMARY_SQL = """
SELECT deptno, count(*) AS head_count, if(count(*) >= 5, '人数较多', '人数较少') AS size_label,
       count(DISTINCT job) AS distinct_jobs, coalesce(string_agg(ename, ',' ORDER BY ename), '') AS names
FROM emp GROUP BY deptno
"""


def lowest_paid_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 lowest-paid employees, ranked by ascending salary."""
    return staff.get_lowest_paid(read_table(spark, data_dir, "emp"))


LOWEST_PAID_STAFF_SQL = """
SELECT row_number() OVER (ORDER BY sal NULLS LAST, empno)::INT AS position, empno, ename, sal
FROM emp QUALIFY position <= 20
"""


def staff_reporting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employee's top-level manager, depth and team size, flagging dangling references and cycles."""
    return staff.resolve_reporting_lines(read_table(spark, data_dir, "emp"))


STAFF_REPORTING_LINES_SQL = """
WITH RECURSIVE lines(empno, status, top_empno, above) AS (
    SELECT empno, if(mgr IS NULL, 'rooted', 'dangling'), empno, []::BIGINT[] FROM emp
    WHERE mgr IS NULL OR mgr NOT IN (SELECT empno FROM emp)
    UNION ALL
    SELECT emp.empno, status, top_empno, list_append(above, mgr) FROM lines JOIN emp ON mgr = lines.empno),
teams AS (SELECT empno, count(*) AS members FROM (SELECT unnest(above) AS empno FROM lines) GROUP BY empno)
SELECT empno, coalesce(status, 'loop') AS status, top_empno, len(above)::INT AS depth,
       if(status IS NULL, NULL, coalesce(members, 0)) AS team_size
FROM emp LEFT JOIN lines USING (empno) LEFT JOIN teams USING (empno)
"""


def _join_staff_departments(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    return staff.join_departments(
        read_table(spark, data_dir, "emp"), read_table(spark, data_dir, "dept"), how
    )

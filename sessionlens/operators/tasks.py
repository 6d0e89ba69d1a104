"""Stored analysis tasks.

``task_param`` is a JSON object of arrays. Each parameter is read from the first element of its array and is unset
if that element is missing, null or empty. Multi-valued parameters store a comma-separated list in that element.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    get,
    lit,
    nullif,
    split,
    when,
)

from sessionlens.functions.id_lists import parse_ids
from sessionlens.functions.json_text import parse_document, parse_integer
from sessionlens.operators.actions import dated_between


class TaskError(ValueError):
    """Raised when a task does not exist or its stored definition cannot be run."""


@dataclass(frozen=True)
class Task:
    """The parsed parameters of a task. ``None`` means a parameter is unset."""

    task_id: int
    start_date: str | None = None
    end_date: str | None = None
    start_age: int | None = None
    end_age: int | None = None
    sex: str | None = None
    professionals: Sequence[str] | None = None
    cities: Sequence[str] | None = None
    keywords: Sequence[str] | None = None
    category_ids: Sequence[str] | None = None
    page_flow: Sequence[int] | None = None

    def covers_date(self) -> Column:
        return dated_between(self.start_date, self.end_date)


def decode_parameters(task_table: DataFrame) -> DataFrame:
    """Parse ``task_param`` into one typed column per parameter, with a ``readable`` flag for successful parses."""

    def string_param(key: str) -> Column:
        return nullif(get(col("parameters")[key], 0), lit(""))

    def list_param(key: str) -> Column:
        return array_remove(split(string_param(key), ","), "")

    parameters = parse_document(col("task_param"), "map<string, array<string>>")
    return task_table.withColumn("parameters", parameters).select(
        "task_id",
        "task_type",
        col("parameters").isNotNull().alias("readable"),
        string_param("startDate").alias("start_date"),
        string_param("endDate").alias("end_date"),
        parse_integer(string_param("startAge")).alias("start_age"),
        parse_integer(string_param("endAge")).alias("end_age"),
        string_param("sex").alias("sex"),
        list_param("professionals").alias("professionals"),
        list_param("cities").alias("cities"),
        list_param("keywords").alias("keywords"),
        list_param("categoryIds").alias("category_ids"),
        parse_ids(string_param("targetPageFlow")).alias("page_flow"),
    )


def load_valid_tasks(task_table: DataFrame, task_type: str) -> list[Task]:
    """Load the tasks of the given type whose parameters can be parsed, sorted by ID.

    Tasks are hand-written job configurations. They are collected to the driver so that their date ranges can
    prune the log scan.
    """
    valid_tasks = decode_parameters(task_table).filter(
        col("readable") & (col("task_type") == task_type)
    )
    return sorted(map(_to_task, valid_tasks.collect()), key=lambda task: task.task_id)


def find_task(task_table: DataFrame, task_id: int, task_type: str = "session") -> Task:
    """Look up a task by ID. The filter is pushed down to the file or database source."""
    row = decode_parameters(task_table.filter(col("task_id") == task_id)).first()
    if row is None:
        raise TaskError(f"There is no task with id {task_id}.")
    if row.task_type != task_type:
        raise TaskError(f"Task {task_id} is of type {row.task_type}, not {task_type}.")
    if not row.readable:
        raise TaskError(
            f"The parameters of task {task_id} are not a JSON object of arrays."
        )
    return _to_task(row)


def explode_actions_by_task(actions: DataFrame, tasks: Sequence[Task]) -> DataFrame:
    """Emit each action once per task whose date range includes it, tagged with ``task_id``, in a single scan."""
    if len(tasks) == 1:
        return actions.filter(tasks[0].covers_date()).withColumn(
            "task_id", _id_literal(tasks[0])
        )
    matching_ids = array(
        *(when(task.covers_date(), _id_literal(task)) for task in tasks)
    ).cast("array<bigint>")
    actions_in_range = actions.filter(any_task_predicate(tasks, Task.covers_date))
    return actions_in_range.withColumn("task_id", explode(matching_ids)).filter(
        col("task_id").isNotNull()
    )


def any_task_predicate(
    tasks: Sequence[Task], predicate_fn: Callable[[Task], Column]
) -> Column:
    """Combine the tasks' predicates with OR. A plain disjunction can be pushed down to the scan."""
    return reduce(operator.or_, map(predicate_fn, tasks), lit(False))


def per_task_predicate(
    tasks: Sequence[Task], predicate_fn: Callable[[Task], Column | None]
) -> Column:
    """Select each row's predicate by ``task_id``. The result is never null, and is true if the task has none."""
    case_expr = when(lit(False), False)
    for task in tasks:
        if (predicate := predicate_fn(task)) is not None:
            case_expr = case_expr.when(
                col("task_id") == task.task_id, coalesce(predicate, lit(False))
            )
    return case_expr.otherwise(True)


def task_ids(spark: SparkSession, tasks: Sequence[Task]) -> DataFrame:
    """Return one row per task so that reports can include tasks with no matching sessions."""
    ids = array(*map(_id_literal, tasks)).cast("array<bigint>")
    return spark.range(1, numPartitions=1).select(explode(ids).alias("task_id"))


def _id_literal(task: Task) -> Column:
    return lit(task.task_id).cast("bigint")


def _to_task(row: Row) -> Task:
    return Task(**{field.name: row[field.name] for field in fields(Task)})

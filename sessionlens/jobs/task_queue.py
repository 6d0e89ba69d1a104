"""Run all unfinished session analysis tasks."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    date_format,
    lit,
    struct,
    when,
)

from sessionlens.jobs.session_analysis import AnalysisOptions, SessionAnalysis
from sessionlens.operators.tasks import Task, load_valid_tasks
from sessionlens.sources.results import ResultStore
from sessionlens.sources.schemas import INPUT_SCHEMAS
from sessionlens.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_PROGRESS_COLUMNS = ("task_status", "start_time", "finish_time")


def status_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table in which a queue records the status of each task it has started."""
    return VersionedTable(spark, folder, INPUT_SCHEMAS["analysis_task"], ["task_id"])


def get_unfinished_tasks(task_table: DataFrame) -> DataFrame:
    """Return the session tasks whose status is not ``finished``, including those with a null status."""
    return task_table.filter(
        (col("task_type") == "session") & ~col("task_status").eqNullSafe("finished")
    )


@dataclass(frozen=True, eq=False)
class TaskQueue:
    """Runs tasks in batches that share scans of the action log.

    A task is marked finished only after all its tables are written, so a restart either skips it or reruns it in
    full. When a batch fails, its tasks are retried individually and only those that fail again are marked failed.
    """

    submitted: DataFrame
    actions: DataFrame
    users: DataFrame
    store: ResultStore
    statuses: VersionedTable
    options: AnalysisOptions = AnalysisOptions()
    tasks_per_scan: int = 16

    def current(self) -> DataFrame:
        """Return the submitted tasks with their recorded progress. Corrections to submitted parameters take effect."""
        recorded_progress = self.statuses.read().select(
            "task_id", struct(*_PROGRESS_COLUMNS).alias("recorded")
        )
        progress = coalesce("recorded", struct(*_PROGRESS_COLUMNS))
        joined = self.submitted.join(recorded_progress, "task_id", "left")
        return joined.withColumns(
            {name: progress[name] for name in _PROGRESS_COLUMNS}
        ).drop("recorded")

    def run(self) -> dict[int, str]:
        """Run all unfinished tasks and return the new status of each."""
        pending_tasks = get_unfinished_tasks(self.current())
        valid_tasks = {
            task.task_id: task for task in load_valid_tasks(pending_tasks, "session")
        }
        pending_ids = sorted(
            row.task_id for row in pending_tasks.select("task_id").collect()
        )
        status_by_id = {}
        for start in range(0, len(pending_ids), self.tasks_per_scan):
            task_ids = pending_ids[start : start + self.tasks_per_scan]
            running_tasks = self._record(
                pending_tasks.filter(col("task_id").isin(*task_ids)).withColumns(
                    {
                        "task_status": lit("running"),
                        "start_time": _now(),
                        "finish_time": lit(None),
                    }
                )
            )
            finished_ids = self._analyse(
                [valid_tasks[task_id] for task_id in task_ids if task_id in valid_tasks]
            )
            status = when(col("task_id").isin(*finished_ids), "finished").otherwise(
                "failed"
            )
            self._record(
                running_tasks.withColumns(
                    {"task_status": status, "finish_time": _now()}
                )
            )
            status_by_id |= {
                task_id: "finished" if task_id in finished_ids else "failed"
                for task_id in task_ids
            }
        return status_by_id

    def _analyse(self, tasks: Sequence[Task]) -> list[int]:
        """Write the tasks' results and return the ids of those that succeeded."""
        task_ids = [task.task_id for task in tasks]
        if not task_ids:
            return []
        try:
            SessionAnalysis(self.actions, self.users, tasks, self.options).write(
                self.store
            )
        except Exception:
            log.exception("The analysis of tasks %s failed.", task_ids)
            return (
                [task_id for task in tasks for task_id in self._analyse([task])]
                if len(tasks) > 1
                else []
            )
        return task_ids

    def _record(self, tasks: DataFrame) -> DataFrame:
        version = self.statuses.latest_number() + 1
        self.statuses.upsert(tasks, version)
        return self.statuses.changes(version)


def _now() -> Column:
    return date_format(current_timestamp(), "yyyy-MM-dd HH:mm:ss")

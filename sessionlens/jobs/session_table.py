"""Build the session table from the full action log, or update it incrementally by day."""

import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sessionlens.operators import sessions
from sessionlens.sources.versioned import VersionedTable


def write_session_table(actions: DataFrame, folder: str) -> dict[str, int]:
    """Write one summary row per session and return the 16 counters aggregated over those rows.

    The counters are observed during the write, so they need no second scan. Spark counts only the successful
    attempt of each task.
    """
    observation = Observation()
    counters = (
        expr.alias(name) for name, expr in sessions.counter_aggregates().items()
    )
    sessions.summarize(actions).observe(observation, *counters).write.mode(
        "overwrite"
    ).parquet(folder)
    return observation.get


class DailySessionTable:
    """A session table versioned by log date, so the latest version is the high-water mark for incremental merges."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = {
            **sessions.SESSION_SCHEMA,
            "first_date": "string",
            "last_date": "string",
        }
        self.table = VersionedTable(spark, folder, schema, ["session_id"])

    def merged_through(self) -> datetime.date | None:
        version = self.table.latest_number()
        return None if version < 0 else datetime.date.fromordinal(version)

    def build(self, actions: DataFrame, through: datetime.date) -> None:
        """Build the table from all actions dated on or before ``through``. Do nothing if it already exists."""
        if self.merged_through() is None:
            self.table.replace(
                _summarize_sessions(actions.filter(col("date") <= through.isoformat())),
                through.toordinal(),
            )

    def merge(self, actions: DataFrame, date: datetime.date) -> None:
        """Merge the actions dated after the last merged date, through ``date``. Earlier actions are not reread.

        Only the affected sessions are upserted.
        """
        last_merged = self.merged_through()
        if last_merged is None:
            self.build(actions, date)
        elif date > last_merged:
            log_date = col("date")
            new_summaries = _summarize_sessions(
                actions.filter(
                    (log_date > last_merged.isoformat())
                    & (log_date <= date.isoformat())
                )
            )
            affected_sessions = self.table.read().join(
                new_summaries, "session_id", "left_semi"
            )
            merged = sessions.merge_summaries(
                affected_sessions.unionByName(new_summaries),
                *_date_span("first_date", "last_date")
            )
            self.table.upsert(merged, date.toordinal())

    def read(self) -> DataFrame:
        """Return the sessions with a ``change`` column showing how the latest merged date affected each one."""
        latest_date = str(self.merged_through())
        change_type = (
            when(col("first_date") == latest_date, "inserted")
            .when(col("last_date") == latest_date, "updated")
            .otherwise("unchanged")
        )
        return self.table.read().select(
            *sessions.SESSION_SCHEMA, change_type.alias("change")
        )


def _summarize_sessions(actions: DataFrame) -> DataFrame:
    return sessions.summarize(actions, *_date_span("date", "date"))


def _date_span(first_date_col: str, last_date_col: str) -> tuple[Column, Column]:
    return F.min(first_date_col).alias("first_date"), F.max(last_date_col).alias(
        "last_date"
    )

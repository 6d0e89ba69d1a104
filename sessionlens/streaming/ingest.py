"""Streaming jobs that append each log line or action exactly once.

A duplicate can arrive arbitrarily late, so a state store would have to hold a second copy of the full history.
These jobs are stateless instead: each batch is deduplicated against the output partitions for its dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if

from sessionlens.jobs.action_load import LineLoader, action_table
from sessionlens.streaming.base import StreamingJob


class LineIngest(StreamingJob):
    """Loads collector log lines into a date-partitioned table and quarantines invalid ones."""

    source = "action_log_lines"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.loader = LineLoader(spark, folder)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.loader.load(batch_df)

    def result(self) -> DataFrame:
        """Return the loaded and quarantined line counts, session count and latest log time per collector file."""
        is_loaded = col("status") == "ok"
        return (
            self.loader.outcomes()
            .groupBy("file_name")
            .agg(
                count_if(is_loaded).alias("loaded"),
                count_if(~is_loaded).alias("quarantined"),
                count_distinct("session_id").alias("sessions"),
                F.max("logged_at").alias("last_logged_at"),
            )
        )


class DistinctActions(StreamingJob):
    """Maintains a deduplicated table of actions."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.actions = action_table(spark, f"{folder}/actions")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.actions.insert_missing(batch_df, distinct=True)

    def result(self) -> DataFrame:
        return self.actions.read()

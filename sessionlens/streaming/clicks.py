"""Streaming jobs that aggregate click events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from sessionlens.functions.times import HOUR, from_second, period_index
from sessionlens.operators import categories
from sessionlens.operators.actions import filter_not_null, filter_valid_time
from sessionlens.operators.interactions import COUNT_COLUMNS
from sessionlens.plans.matching import anti_join
from sessionlens.plans.reuse import cached
from sessionlens.plans.unions import union_by_name
from sessionlens.sources.versioned import VersionedTable, daily_partition_expr
from sessionlens.streaming.base import StreamingJob


class DailyTopCategories(StreamingJob):
    """Maintains the top categories per date, recomputing the ranking for every date in a batch."""

    def __init__(
        self, spark: SparkSession, folder: str, limit: int = categories.TOP_CATEGORIES
    ):
        super().__init__(spark, folder)
        self.limit = limit
        fields = {"category_id": "bigint", **dict.fromkeys(COUNT_COLUMNS, "bigint")}
        daily_schema = {"date": "string", **fields}
        self.counts = VersionedTable(
            spark,
            f"{folder}/counts",
            daily_schema,
            ["date", "category_id"],
            daily_partition_expr("date"),
        )
        self.top = VersionedTable(
            spark,
            f"{folder}/top",
            {"date": "string", "position": "int", **fields},
            ["date"],
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return categories.count_by_category(stream_df, ["date"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_df, batch_id)
        affected_counts_df = self.counts.read(
            self.counts.parts_of(self.counts.changes(batch_id))
        )
        self.top.upsert(
            categories.top_categories(affected_counts_df, self.limit, ["date"]),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.top.read()


class CitySlidingClicks(StreamingJob):
    """Counts clicks per user city in sliding windows of ``length`` seconds that start every ``slide`` seconds.

    Each batch is pre-aggregated by user and slide interval before the join with the user table, to avoid skew from
    very active users and signed-out visitors. The stored totals are the job's only state.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        users: DataFrame,
        length: int = HOUR,
        slide: int = 600,
    ):
        if length % slide:
            raise ValueError("The window length must be a multiple of the slide.")
        super().__init__(spark, folder)
        self.users = users
        self.length = length
        self.slide = slide
        key_schema = {
            "window_start": "timestamp_ntz",
            "window_end": "timestamp_ntz",
            "city": "string",
        }
        schema = {**key_schema, "click_count": "bigint"}
        self.windows = VersionedTable(
            spark,
            f"{folder}/windows",
            schema,
            list(key_schema),
            daily_partition_expr("window_start"),
            fold={"click_count": F.sum},
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.upsert(self._count(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()

    def _count(self, actions_df: DataFrame) -> DataFrame:
        slide_start = from_second(period_index(col("second"), self.slide) * self.slide)
        return (
            filter_valid_time(actions_df, "click_category_id")
            .groupBy("user_id", slide_start.alias("time"))
            .count()
            .join(self.users.select("user_id", "city"), "user_id", "left")
            .groupBy(
                window("time", f"{self.length} seconds", f"{self.slide} seconds"),
                "city",
            )
            .agg(F.sum("count").alias("click_count"))
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "city",
                "click_count",
            )
        )


class ClickBlocklist(StreamingJob):
    """Blocklists users who click one product at least ``min_clicks`` times on one date.

    A batch reads only the offence partitions for its own dates. Its changes are aggregated into the blocklist
    without reading that table.
    """

    def __init__(self, spark: SparkSession, folder: str, min_clicks: int = 20):
        super().__init__(spark, folder)
        self.min_clicks = min_clicks
        key_schema = {
            "user_id": "bigint",
            "date": "string",
            "click_product_id": "bigint",
        }
        blocklist_schema = {
            "user_id": "bigint",
            "first_date": "string",
            "offences": "bigint",
            "max_clicks": "bigint",
        }
        offence_schema = {**key_schema, "clicks": "bigint"}
        self.offences = VersionedTable(
            spark,
            f"{folder}/offences",
            offence_schema,
            list(key_schema),
            daily_partition_expr("date"),
        )
        agg_funcs = {"first_date": F.min, "offences": F.sum, "max_clicks": F.max}
        self.blocklist = VersionedTable(
            spark, f"{folder}/blocklist", blocklist_schema, ["user_id"], fold=agg_funcs
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_not_null(stream_df, "user_id", "click_product_id")
            .groupBy(*self.offences.key)
            .agg(count("*").alias("clicks"))
            .filter(col("clicks") >= self.min_clicks)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as offences_df:
            new_offences_df = anti_join(
                offences_df, self.offences.look_up(offences_df), self.offences.key
            )
            changes = [
                offences_df.selectExpr(
                    "user_id",
                    "date AS first_date",
                    "0L AS offences",
                    "clicks AS max_clicks",
                ),
                new_offences_df.selectExpr("user_id", "1L AS offences"),
            ]
            # Write the blocklist first: once the offences are stored, a retry cannot tell which ones were new.
            self.blocklist.upsert(union_by_name(changes), batch_id)
            self.offences.upsert(offences_df, batch_id)

    def result(self) -> DataFrame:
        return self.blocklist.read()

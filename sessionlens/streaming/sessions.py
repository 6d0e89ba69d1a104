"""Streaming jobs that track sessions. A session never expires: a row that arrives days later still extends it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    current_timestamp,
    explode,
    unix_millis,
    when,
)

from sessionlens.functions.times import from_second
from sessionlens.operators import sessions
from sessionlens.operators.orders import explode_orders_and_payments
from sessionlens.plans.reuse import cached
from sessionlens.plans.unions import union_by_name
from sessionlens.sources.versioned import VersionedTable
from sessionlens.streaming.base import StreamingJob


class SessionRollup(StreamingJob):
    """Maintains a table of session summaries and clicked categories."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = {**sessions.SESSION_SCHEMA, "click_category_ids": "string"}
        self.sessions = VersionedTable(
            spark, f"{folder}/sessions", schema, ["session_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return sessions.summarize(stream_df, sessions.clicked_categories())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sessions.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()


class SessionCounters(StreamingJob):
    """Publishes the 16 duration and depth counters after each batch.

    Counters are updated incrementally: a changed session decrements its previous buckets and increments its new ones.
    Previous lengths are partitioned by the batch in which the session first arrived, so a batch reads only the
    partitions of sessions that are still active, regardless of replay speed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        length_schema = {
            "session_id": "string",
            "visit_length": "bigint",
            "step_length": "bigint",
            "arrival": "bigint",
        }
        counter_schema = {"counter": "string", "sessions": "bigint"}
        self.lengths = VersionedTable(
            spark,
            f"{folder}/session_lengths",
            length_schema,
            ["session_id"],
            part="arrival",
        )
        self.counters = VersionedTable(
            spark, f"{folder}/counters", counter_schema, ["counter"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the batch timestamp, which is stable across retries.
        timestamped_df = stream_df.withColumn(
            "arrival", unix_millis(current_timestamp())
        )
        return sessions.summarize(timestamped_df, F.min("arrival").alias("arrival"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as changed_df:
            negated_df = sessions.counters(self.lengths.look_up(changed_df)).withColumn(
                "sessions", -col("sessions")
            )
            combined_df = union_by_name(
                [self.counters.read(), negated_df, sessions.counters(changed_df)]
            )
            # Write the counters first: once the lengths are upserted, a retry cannot read their previous values.
            self.counters.replace(
                combined_df.groupBy("counter").agg(F.sum("sessions").alias("sessions")),
                batch_id,
            )
            self.lengths.upsert(changed_df, batch_id)

    def result(self) -> DataFrame:
        return (
            self.counters.read()
            if self.counters.versions()
            else sessions.counters(self.lengths.read())
        )


class OrderPayments(StreamingJob):
    """Matches each order to the first payment for the same session and product within ``deadline`` seconds.

    A stream-stream outer join would need a watermark, which drops late rows. Instead, state is keyed by session,
    product and time block, and holds bounded sets of distinct order and payment times in seconds. A block's
    orders are matched again whenever its state changes.
    """

    def __init__(self, spark: SparkSession, folder: str, deadline: int = 1800):
        super().__init__(spark, folder)
        self.deadline = deadline
        key_schema = {
            "session_id": "string",
            "product_id": "bigint",
            "order_time": "timestamp_ntz",
        }
        self.orders = VersionedTable(
            spark,
            f"{folder}/orders",
            {**key_schema, "pay_time": "timestamp_ntz"},
            list(key_schema),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        event_time = col("second")
        is_payment = col("is_payment")
        order_time = col("ordered")
        on_time_payments = F.filter(
            "payments",
            lambda time: time.between(order_time, order_time + self.deadline),
        )
        return (
            explode_orders_and_payments(stream_df, "session_id", self.deadline)
            .groupBy("session_id", "product_id", "block")
            .agg(
                collect_set(when(~is_payment, event_time)).alias("orders"),
                collect_set(when(is_payment, event_time)).alias("payments"),
            )
            .withColumn("ordered", explode("orders"))
            .select(
                "session_id",
                "product_id",
                from_second(order_time).alias("order_time"),
                from_second(array_min(on_time_payments)).alias("pay_time"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.orders.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.orders.read()

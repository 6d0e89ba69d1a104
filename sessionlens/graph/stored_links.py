"""Edges written once and bucketed by source, so that message passing shuffles only the messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, expr

from sessionlens.graph.edges import disable_broadcast_if_large
from sessionlens.plans.reuse import materialize, materialize_bucketed

LINKS_PER_BUCKET = 200_000
SPLITS_PER_BUCKET = 8

_BUCKET_LIMIT_CONFIGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.bucketing.maxBuckets",
)


class StoredLinks:
    """A table of ``count`` edges (``src``, ``dst``), in at most as many buckets as the session has shuffle partitions.

    To limit skew, a hub's edges are salted into splits much smaller than a bucket, and its messages are replicated to
    each. There are at most ``SPLITS_PER_BUCKET`` hubs per bucket at any graph size, so the hub table can be broadcast.
    """

    def __init__(
        self, links: DataFrame, count: int, links_per_bucket: int = LINKS_PER_BUCKET
    ):
        self.count = count
        bucket_limits = (
            int(links.sparkSession.conf.get(config_key))
            for config_key in _BUCKET_LIMIT_CONFIGS
        )
        self._buckets = min(1 + count // links_per_bucket, *bucket_limits)
        split_size = 1 + count // (SPLITS_PER_BUCKET * self._buckets)
        split_counts = links.groupBy("src").agg(
            ceil(F.count("*") / split_size).alias("shares")
        )
        self._hubs = materialize(split_counts.filter("shares > 1"))
        salted_edges = self._with_share(links, "pmod(xxhash64(dst), shares)")
        self._links = materialize_bucketed(salted_edges, self._buckets, "src", "share")

    def send(self, messages: DataFrame) -> DataFrame:
        """Send each message along every outgoing edge of its ``id``, replacing ``id`` with the edge's destination."""
        salted_messages = self._with_share(
            messages.withColumnRenamed("id", "src"), "explode(sequence(0L, shares - 1))"
        )
        partitioned_messages = disable_broadcast_if_large(
            salted_messages.repartition(self._buckets, "src", "share"), self.count
        )
        delivered_messages = self._links.join(partitioned_messages, ["src", "share"])
        return delivered_messages.drop("src", "share").withColumnRenamed("dst", "id")

    def _with_share(self, df: DataFrame, salt_sql: str) -> DataFrame:
        with_split_counts = df.join(broadcast(self._hubs), "src", "left").fillna(
            {"shares": 1}
        )
        return with_split_counts.withColumn("share", expr(salt_sql)).drop("shares")

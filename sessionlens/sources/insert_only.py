"""An insert-only Parquet table that uses its existing keys to make loads idempotent."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit

from sessionlens.plans.matching import anti_join, semi_join
from sessionlens.plans.repeats import DuplicateKeyFilter
from sessionlens.plans.reuse import release, tracking_tables
from sessionlens.sources import folders
from sessionlens.sources.schemas import Schema, to_ddl, create_empty_df
from sessionlens.sources.tables import (
    create_append_writer,
    publish_table,
    read_or_empty,
    write_once,
)

# Up to this row count, joining the whole batch is cheaper than prefiltering for candidate duplicates.
SMALL_BATCH_THRESHOLD = 200_000


@dataclass(frozen=True)
class InsertOnlyTable:
    """A table that only inserts rows whose ``key`` is not already present.

    ``partition`` is a non-null column determined by the key. ``clustered_by`` is a key column with a narrow range
    within each batch, such as a timestamp, so that Parquet min/max statistics can be used to skip other batches.
    """

    spark: SparkSession
    folder: str
    schema: Schema
    key: Sequence[str]
    partition: str | None
    clustered_by: str

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.folder, self.schema)

    def publish(self, table: str) -> None:
        """Register the table in the catalog under the given name."""
        publish_table(self.spark, table, self.schema, self.folder, self.partition)

    def initialize(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` without deduplicating. Do nothing if it is already initialized."""
        write_once(df.select(*self.schema), self.folder, *self._partitioning)

    def missing(self, df: DataFrame, distinct: bool = False) -> DataFrame:
        """Return the rows whose key is not yet in the table, deduplicated if ``distinct`` is set.

        For a large batch, only incoming and overlapping existing rows with a duplicate key hash are shuffled and joined.
        """

        def exclude_existing(
            incoming_df: DataFrame, existing_df: DataFrame
        ) -> DataFrame:
            """Drop rows with existing keys. Semi-joining first avoids shuffling those keys for a small batch."""
            incoming_df = incoming_df.distinct() if distinct else incoming_df
            return anti_join(
                incoming_df,
                semi_join(existing_df, incoming_df, self.key).distinct(),
                self.key,
            )

        existing_keys_df, row_count = self._keys_near(df)
        if row_count <= SMALL_BATCH_THRESHOLD:
            return exclude_existing(df, existing_keys_df)
        dup_filter = DuplicateKeyFilter(
            existing_keys_df.union(df.select(*self.key)), self.key
        )
        return dup_filter.singles(df).union(
            exclude_existing(
                dup_filter.suspects(df), dup_filter.suspects(existing_keys_df)
            )
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df``, rebalancing so that small partitions get one file and large ones are split across tasks."""
        rebalanced_df = df.select(*self.schema).hint("rebalance", *self._partitioning)
        create_append_writer(rebalanced_df).parquet(
            self.folder, partitionBy=self.partition
        )

    def insert_missing(self, df: DataFrame, distinct: bool = False) -> None:
        with tracking_tables() as temp_tables:
            self.append(self.missing(df, distinct))
        release(*temp_tables)

    @property
    def _partitioning(self) -> list[str]:
        return [self.partition] if self.partition else []

    def _keys_near(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Return the existing keys in the batch's partitions and ``clustered_by`` range, and the batch's row count."""
        cluster_col = col(self.clustered_by)
        stats = [
            count("*"),
            F.min(cluster_col),
            F.max(cluster_col),
            count_if(cluster_col.isNull()) > 0,
        ]
        row_count, lower, upper, has_nulls, *partitions = df.agg(
            *stats, *map(collect_set, self._partitioning)
        ).first()
        existing_df = (
            self._read_partitions(*partitions) if self.partition else self.read()
        )
        in_range_df = existing_df.filter(
            cluster_col.between(lower, upper) | (cluster_col.isNull() & lit(has_nulls))
        )
        return in_range_df.select(*self.key), row_count

    def _read_partitions(self, values: Sequence[object]) -> DataFrame:
        """Read partitions by path instead of filtering, so Spark does not list the files of other partitions."""
        target_dirs = {f"{self.partition}={value}" for value in values}
        partition_dirs = [
            name
            for name in folders.list_folder(self.spark, self.folder)
            if unquote(name) in target_dirs
        ]
        if not partition_dirs:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.folder
        )
        return reader.parquet(*(f"{self.folder}/{name}" for name in partition_dirs))

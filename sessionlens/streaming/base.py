"""Shared logic for streaming jobs: starting, resuming, and replaying a stored table."""

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sessionlens.sources.schemas import INPUT_SCHEMAS, to_ddl
from sessionlens.sources.tables import is_complete, read_table, table_path, write_once

# Late rows are never dropped, so state never expires and must be stored on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class ReplayConfig:
    """Settings for replaying a stored table. They are independent of table size; a larger table takes more batches.

    Source files are streamed in place, about ``bytes_per_core`` per core in each batch unless ``files_per_batch`` is
    set, and must not change during the replay. Only a table with too few files for ``min_batches`` batches is first
    repartitioned into staging files of at most ``rows_per_file`` rows, of which a batch reads one per core.

    ``state_partitions`` defaults to the number of cores. The checkpoint fixes it permanently, since adaptive query
    execution cannot repartition state.
    """

    files_per_batch: int | None = None
    state_partitions: int | None = None
    rows_per_file: int = 1_000_000
    min_batches: int = 3
    bytes_per_core: int = 128 << 20


class StreamingJob(ABC):
    """Base class for jobs that maintain output tables and a checkpoint under ``folder``.

    After a restart, Spark passes the uncommitted batch to :meth:`apply` again with the same batch ID. Implementations
    must be idempotent: retrying a fully or partially applied batch gives the same tables as applying it once.
    """

    source: ClassVar[str] = "user_visit_action"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming plan. For an aggregation, each batch holds the updated totals of the changed keys."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, stream_df: DataFrame, settings: Mapping[str, str] | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.apply)
        )
        with _QUERY_START_LOCK, _temporary_settings(
            self.spark, {**STATE_STORE_SETTINGS, **(settings or {})}
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def watch(self, landing_dir: str, files_per_batch: int) -> DataFrame:
        """Stream the Parquet files that arrive in ``landing_dir``, using the schema of this job's source table."""
        reader = self.spark.readStream.schema(to_ddl(INPUT_SCHEMAS[self.source]))
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)

    def replay(self, data_dir: str, config: ReplayConfig = ReplayConfig()) -> DataFrame:
        """Replay the stored source table through the job in micro-batches and return the result."""
        cores = self.spark.sparkContext.defaultParallelism
        settings = {
            "spark.sql.shuffle.partitions": str(config.state_partitions or cores)
        }
        self.start(
            self._history(data_dir, config, cores), settings, availableNow=True
        ).awaitTermination()
        return self.result()

    def _history(self, data_dir: str, config: ReplayConfig, cores: int) -> DataFrame:
        src_path = table_path(data_dir, self.source)
        staging_path = f"{self.folder}/replayed"
        num_files, avg_size = (
            self.spark.read.load(src_path, "binaryFile")
            .selectExpr("count(*)", "avg(length)")
            .first()
        )
        # A replay that started on the staging copy must finish there, since its checkpoint tracks only those files.
        if num_files >= max(config.min_batches, 2) and not is_complete(
            self.spark, staging_path
        ):
            files_per_batch = config.files_per_batch or math.ceil(
                cores * config.bytes_per_core / avg_size
            )
            return self.watch(
                src_path, min(files_per_batch, num_files // config.min_batches)
            )
        files_per_batch = config.files_per_batch or cores
        source_df = read_table(self.spark, data_dir, self.source).repartition(
            config.min_batches * files_per_batch
        )
        write_once(source_df, staging_path, maxRecordsPerFile=config.rows_per_file)
        return self.watch(staging_path, files_per_batch)


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored right after."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

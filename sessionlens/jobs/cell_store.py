"""Export the account table as sorted cell files for bulk loading into a wide-column store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, max_by, struct

from sessionlens.operators.cells import (
    CELL_SCHEMA,
    COLUMN_FAMILY,
    region_index,
    row_key,
    sort_cells,
    to_cells,
    to_sorted_cells,
)
from sessionlens.plans.reuse import materialize, materialize_counted
from sessionlens.plans.unions import union_by_name
from sessionlens.sources.schemas import ACCOUNT_SCHEMA, to_ddl
from sessionlens.sources.versioned import VersionedTable

_CHANGE_VERSION_SCHEMA = {"changed_at": "timestamp_ntz", "change_id": "bigint"}


def export_cells(
    accounts: DataFrame, folder: str, split_keys: Sequence[str] = ()
) -> None:
    """Overwrite the export with one sorted file per row key range, partitioned by region if split keys are given."""
    if split_keys:
        write_regions(to_sorted_cells(accounts), folder, split_keys)
    else:
        _writer_without_row_limit(to_sorted_cells(accounts)).parquet(folder)


def write_regions(cells: DataFrame, folder: str, split_keys: Sequence[str]) -> None:
    """Write cells that are already range-partitioned by row key as sorted files under ``region=<number>``.

    The ranges follow the data distribution, so many tasks write a large region. A task starts a new file at each
    split key.
    """
    sorted_cells = cells.withColumn("region", region_index(split_keys))
    sorted_cells = sorted_cells.sortWithinPartitions(
        "region", "row_key", "family", "qualifier"
    )
    _writer_without_row_limit(sorted_cells).partitionBy("region").parquet(folder)


def _writer_without_row_limit(cells: DataFrame) -> DataFrameWriter:
    """Return an overwrite writer that disables ``maxRecordsPerFile``, which could split a row key across files."""
    return cells.write.mode("overwrite").options(
        maxRecordsPerFile=0, partitionOverwriteMode="static"
    )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported cells with their global ``position`` across the files in key order.

    A position is the cell's index within its file plus a per-file offset. The offsets are materialized first, so
    that Spark knows their size and can broadcast them instead of shuffling the cells.
    """
    cells = (
        spark.read.schema(to_ddl(CELL_SCHEMA))
        .parquet(folder)
        .select("*", "_metadata.file_path", "_metadata.row_index")
    )
    offsets = materialize(
        cells.groupBy("file_path")
        .agg(F.min("row_key").alias("first_key"), count("*").alias("cells"))
        .select(
            "file_path",
            (F.sum("cells").over(Window.orderBy("first_key")) - col("cells")).alias(
                "offset"
            ),
        )
    )
    position = col("offset") + col("row_index") + 1
    return cells.join(offsets, "file_path").select(
        position.alias("position"), *CELL_SCHEMA
    )


class CellStore:
    """A sorted cell table maintained from an account change feed.

    Each cell records the change that wrote it, and a delete leaves a tombstone with a null qualifier. Changes can
    therefore arrive in any batches and in any order: an older change never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(
            spark, folder, {**CELL_SCHEMA, **_CHANGE_VERSION_SCHEMA}, ["row_key"]
        )

    def initialize(self, accounts: DataFrame) -> None:
        """Load the initial snapshot from the account table. Do nothing if the store already exists."""
        if not self.table.versions():
            self.table.replace(
                to_sorted_cells(accounts).withColumns(
                    dict.fromkeys(_CHANGE_VERSION_SCHEMA, lit(None))
                ),
                0,
            )

    def apply(self, change_feed: DataFrame) -> int:
        """Merge the change feed into a new sorted snapshot and return the number of changed accounts."""
        snapshot = self.table.read()
        latest_changes = change_feed.groupBy(row_key().alias("row_key")).agg(
            max_by(struct(*change_feed.columns), struct(*_CHANGE_VERSION_SCHEMA)).alias(
                "change"
            )
        )
        applied_versions = snapshot.filter(
            "qualifier IS NULL OR qualifier = 'id'"
        ).filter("change_id IS NOT NULL")
        changes, change_count = materialize_counted(
            latest_changes.select("row_key", "change.*")
            .join(
                applied_versions.select(
                    "row_key", struct(*_CHANGE_VERSION_SCHEMA).alias("applied")
                ),
                "row_key",
                "left",
            )
            .filter(
                isnull("applied") | (struct(*_CHANGE_VERSION_SCHEMA) > col("applied"))
            )
        )
        if change_count:
            unchanged_cells = snapshot.join(changes, "row_key", "left_anti")
            upserted_cells = to_cells(
                changes.filter("NOT is_deleted").select(
                    *ACCOUNT_SCHEMA, *_CHANGE_VERSION_SCHEMA
                ),
                carry=list(_CHANGE_VERSION_SCHEMA),
            )
            tombstones = changes.filter("is_deleted").select(
                "row_key", lit(COLUMN_FAMILY).alias("family"), *_CHANGE_VERSION_SCHEMA
            )
            self.table.replace(
                sort_cells(
                    union_by_name([unchanged_cells, upserted_cells, tombstones])
                ),
                self.table.latest_number() + 1,
            )
        return change_count

    def read(self) -> DataFrame:
        """Return the live cells with the ``change_id`` that wrote them, which is null for the initial load."""
        return (
            self.table.read()
            .filter("qualifier IS NOT NULL")
            .select(*CELL_SCHEMA, "change_id")
        )

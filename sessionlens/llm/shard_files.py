"""Map a corpus to shards, using either its existing Parquet files or the locations listed in a manifest."""

import json
import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regexp_extract, struct
from pyspark.sql.types import StructType

from sessionlens.plans.reuse import materialize
from sessionlens.sources.tables import is_complete

_MANIFEST_SCHEMA = {
    "shard": "int32",
    "location": "string",
    "has_slots": "bool",
    "rows": "int64",
    "size": "int64",
}


class Location(NamedTuple):
    """A shard's path: a folder with a ``slot`` column, or a single file whose row order defines the slots."""

    path: str
    has_slots: bool


class Shards(NamedTuple):
    """Rows with a ``shard`` and a zero-based ``slot`` within it, plus the ``locations`` of persisted shards."""

    rows: DataFrame
    locations: dict[int, Location]


def folder_as_shards(spark: SparkSession, folder: str) -> Shards:
    """Read each Parquet file in a folder as a shard, in name order. Overwrites ``shard`` and ``slot``."""
    df = spark.read.parquet(folder)
    located_df, files = _locate_rows(df)
    # The files of a partitioned table omit the partition columns, so they cannot be used as standalone shards.
    is_unpartitioned = (
        df.columns == spark.read.parquet(folder, recursiveFileLookup=True).columns
    )
    locations = {
        shard: Location(path, False)
        for shard, (path, _) in enumerate(files)
        if is_unpartitioned
    }
    return Shards(
        _assign_shard_slots(
            located_df, [(path, shard, 0, 0) for shard, (path, _) in enumerate(files)]
        ),
        locations,
    )


def sorted_rows_as_shards(df: DataFrame, num_shards: int) -> Shards:
    """Group sorted rows into at most ``num_shards`` shards of consecutive files and add a zero-based ``position``.

    Each shard takes the id that its first row would get in an even split, so rebalancing moves little data and
    roughly preserves the order. Overwrites the ``position``, ``shard`` and ``slot`` columns.
    """
    located_df, files = _locate_rows(df.drop("position"))
    total_rows = sum(row_count for _, row_count in files)
    assignments = []
    shard_offsets = {}
    offset = 0
    for path, row_count in files:
        shard = offset * num_shards // total_rows
        assignments.append(
            (path, shard, offset - shard_offsets.setdefault(shard, offset), offset)
        )
        offset += row_count
    return Shards(
        _assign_shard_slots(
            located_df, assignments, "first_position + index AS position"
        ),
        {},
    )


def write_manifest(
    shards: Shards, folder: str, shard_stats: dict[int, tuple[int, int]]
) -> None:
    """Write the schema and each shard's location, row count and byte size. The final write commits the layout."""
    spark = shards.rows.sparkSession
    schema_df = create_local_dataframe(
        spark,
        {"schema": "string"},
        [(shards.rows.drop("shard", "slot").schema.json(),)],
    )
    schema_df.write.text(f"{folder}/schema")
    entries = [
        (shard, *location, *shard_stats[shard])
        for shard, location in sorted(shards.locations.items())
    ]
    writer = create_local_dataframe(spark, _MANIFEST_SCHEMA, entries).coalesce(1).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        f"{folder}/manifest"
    )


def read_shards(spark: SparkSession, folder: str) -> Shards:
    """Read all shards of a resharded corpus, both rewritten and unchanged, using the manifest in ``folder``."""
    if not is_complete(spark, f"{folder}/manifest"):
        raise FileNotFoundError(f"{folder} holds no finished resharding.")
    schema = StructType.fromJson(
        json.loads(spark.read.text(f"{folder}/schema").first()[0])
    )
    manifest = spark.read.parquet(f"{folder}/manifest").collect()
    files = [
        (entry.location, entry.shard, 0, 0) for entry in manifest if not entry.has_slots
    ]
    folders = [entry.location for entry in manifest if entry.has_slots]

    def read_parquet(paths: Sequence[str], read_schema: StructType) -> DataFrame:
        escaped_paths = (re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
        return spark.read.schema(read_schema).parquet(
            *escaped_paths, recursiveFileLookup=True
        )

    unchanged_df = _assign_shard_slots(
        _with_file_metadata(
            read_parquet([unquote(path) for path, *_ in files], schema)
        ),
        files,
    )
    rewritten_df = read_parquet(folders, StructType([*schema]).add("slot", "long"))
    shard = regexp_extract(
        rewritten_df.metadataColumn("_metadata")["file_path"], r"shard=(\d+)/[^/]+$", 1
    ).cast("int")
    df = unchanged_df.unionByName(rewritten_df.withColumn("shard", shard))
    return Shards(
        df,
        {entry.shard: Location(entry.location, entry.has_slots) for entry in manifest},
    )


def create_local_dataframe(
    spark: SparkSession, schema: dict[str, str], rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from driver-side rows with the given Arrow types. Spark broadcasts it only if it is small."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(schema.items())
    }
    return spark.createDataFrame(pa.table(columns))


def _with_file_metadata(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    return df.select(struct("*"), metadata["file_path"], metadata["row_index"]).toDF(
        "row", "path", "index"
    )


def _locate_rows(df: DataFrame) -> tuple[DataFrame, list[tuple[str, int]]]:
    """Return the rows with their file metadata, and the sorted files with their row counts.

    Input that is not a plain file scan is materialized first.
    """
    data_df = df.drop("shard", "slot")
    try:
        located_df = _with_file_metadata(data_df)
    except AnalysisException:
        return _locate_rows(materialize(data_df))
    files = located_df.groupBy("path").agg(count("*"), F.max("index") + 1).collect()
    if any(row_count != expected_count for _, row_count, expected_count in files):
        return _locate_rows(materialize(data_df))
    # Spark zero-pads part numbers to only five digits, so pad them further to sort in numeric order.
    files.sort(
        key=lambda file: re.sub(
            r"(?<=/part-)\d+", lambda match: match[0].zfill(12), file.path
        )
    )
    return located_df, [(path, row_count) for path, row_count, _ in files]


def _assign_shard_slots(
    located_df: DataFrame,
    assignments: Sequence[tuple[str, int, int, int]],
    *extra_exprs: str,
) -> DataFrame:
    schema = {
        "path": "string",
        "shard": "int32",
        "first_slot": "int64",
        "first_position": "int64",
    }
    joined_df = located_df.join(
        create_local_dataframe(located_df.sparkSession, schema, assignments), "path"
    )
    return joined_df.selectExpr(
        "row.*", *extra_exprs, "shard", "first_slot + index AS slot"
    )

"""Partition cell files to match the existing regions of a wide-column table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    crc32,
    octet_length,
    size,
    sort_array,
    struct,
)

from sessionlens.jobs.cell_store import write_regions
from sessionlens.operators.cells import CELL_SCHEMA, region_bounds
from sessionlens.plans.reuse import materialize_measured, release
from sessionlens.sources import folders
from sessionlens.sources.schemas import Schema, to_ddl
from sessionlens.sources.versioned import VersionedTable

MANIFEST: Schema = {
    "region": "int",
    "start_key": "string",
    "end_key": "string",
    "row_keys": "bigint",
    "first_key": "string",
    "last_key": "string",
    "cells": "bigint",
    "value_bytes": "bigint",
    "checksum": "bigint",
    "files": "array<string>",
}


class LoadError(RuntimeError):
    """Raised when the output files do not contain each exported cell exactly once."""


class RegionLoad:
    """Versioned loads under ``folder``, with a manifest that lists the files of the current load.

    Each load is written to a new folder, validated, and then committed by writing the manifest. Readers that use
    the manifest see either the previous load or the new one, never a failed load.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._loads = f"{folder}/loads"
        self._manifest = VersionedTable(
            spark, f"{folder}/manifest", MANIFEST, ["region"]
        )

    def deliver(self, cell_folder: str, split_keys: Sequence[str]) -> None:
        """Partition the cells at the split keys, regardless of input file layout, then validate and commit the load."""
        version = (
            max(map(int, folders.list_folder(self._spark, self._loads)), default=-1) + 1
        )
        exported_cells = self._cells(cell_folder).select(*CELL_SCHEMA)
        load_folder = f"{self._loads}/{version:010d}"
        write_regions(
            exported_cells.repartitionByRange("row_key"), load_folder, split_keys
        )

        aggregates = _checksum_aggregates()
        manifest, actual = materialize_measured(
            self._describe(load_folder, split_keys),
            **{name: F.sum(name) for name in (*aggregates, "places")},
        )
        expected = (
            exported_cells.agg(*(expr.alias(name) for name, expr in aggregates.items()))
            .fillna(0)
            .first()
            .asDict()
        )
        if actual != {**expected, "places": expected["cells"]}:
            raise LoadError(
                f"The export has {expected}, but the load in {load_folder} has {actual}."
            )
        self._manifest.replace(manifest, version)
        release(manifest)

    def manifest(self) -> DataFrame:
        """Return one row per region, including empty ones, with its bounds, statistics and files in key order."""
        return self._manifest.read()

    def superseded_folders(self) -> list[str]:
        """List the load folders older than the current one. A retention policy may expire them once readers finish."""
        names = folders.list_folder(self._spark, self._loads)
        return [
            f"{self._loads}/{name}"
            for name in names
            if int(name) < self._manifest.latest_number()
        ]

    def _cells(self, folder: str) -> DataFrame:
        return self._spark.read.schema(
            to_ddl({**CELL_SCHEMA, "region": "int"})
        ).parquet(folder)

    def _describe(self, folder: str, split_keys: Sequence[str]) -> DataFrame:
        """Build the manifest for a load, with the number of distinct cell coordinates in ``places``."""
        # A row key's cells are co-located, so this shuffles one row per key; a distinct count would shuffle every cell.
        aggregates = {
            **_checksum_aggregates(),
            "places": size(collect_set(struct("family", "qualifier"))),
        }
        region_stats = (
            self._cells(folder)
            .groupBy("region", "row_key", col("_metadata.file_path").alias("file"))
            .agg(*(expr.alias(name) for name, expr in aggregates.items()))
            .groupBy("region")
            .agg(
                *(F.sum(name).alias(name) for name in aggregates),
                count("*").alias("row_keys"),
                F.min("row_key").alias("first_key"),
                F.max("row_key").alias("last_key"),
                sort_array(collect_set("file")).alias("files"),
            )
        )
        regions = region_bounds(self._spark, split_keys).join(
            region_stats, "region", "left"
        )
        return regions.fillna(0, [*aggregates, "row_keys"]).withColumn(
            "files", coalesce("files", array())
        )


def _checksum_aggregates() -> dict[str, Column]:
    return {
        "cells": count("*"),
        "value_bytes": F.sum(octet_length("value")),
        "checksum": F.sum(crc32(concat_ws("\x01", *CELL_SCHEMA))),
    }

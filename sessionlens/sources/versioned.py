"""A keyed Parquet table stored as immutable version folders, so an interrupted write never corrupts it."""

import math
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sessionlens.plans.matching import anti_join, semi_join
from sessionlens.sources import folders
from sessionlens.sources.schemas import (
    Schema,
    conform_to_schema,
    to_ddl,
    create_empty_df,
)
from sessionlens.sources.tables import is_complete, write_once

_VERSION_FOLDER_PATTERN = re.compile(r"(\d+)-(?:(snapshot)|changes|merged(\d+))")
_SNAPSHOT_LEVEL = math.inf


class Version(NamedTuple):
    """A table version and its compaction ``level``. It supersedes the lower-level versions directly before it."""

    number: int
    level: float
    folder: str


def daily_partition_expr(column: str) -> str:
    """Return a ``part`` expression that partitions a date or timestamp column by day."""
    return f"unix_date(try_cast({column} AS date))"


@dataclass(frozen=True)
class VersionedTable:
    """A table of numbered, write-once folders, each holding a full snapshot or a change set for some keys.

    A version is committed once Spark writes its ``_SUCCESS`` marker. Rewriting a committed version is a no-op,
    which makes retried merges and micro-batches idempotent.

    ``part`` is an integer SQL expression whose value must never change for a key. Every version is partitioned
    by it, so that readers can prune partitions.

    ``fold`` maps each non-key column to an associative aggregate, such as a sum or a minimum. An upsert is then
    aggregated into a key's row instead of replacing it, so a writer need not read the table first.
    """

    spark: SparkSession
    folder: str
    schema: Schema
    key: Sequence[str]
    part: str | None = None
    max_change_sets: int = 16
    fold: Mapping[str, Callable[[str], Column]] | None = None

    def versions(self) -> list[Version]:
        """Return the committed versions that make up the current table, oldest first."""
        active: list[Version] = []
        for version in reversed(self._stored_versions()):
            if (not active or version.level >= active[-1].level) and is_complete(
                self.spark, version.folder
            ):
                active.append(version)
                if version.level == _SNAPSHOT_LEVEL:
                    break
        return active[::-1]

    def latest_number(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max((version.number for version in self.versions()), default=-1)

    def superseded_folders(self) -> list[str]:
        """Return the folders of superseded versions. A retention policy may expire them once readers are done."""
        active = self.versions()
        return [
            v.folder
            for v in self._stored_versions()
            if active and v < active[-1] and v not in active
        ]

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Return each key's latest rows, or its aggregate if ``fold`` is set. ``parts`` limits the partitions read."""
        return self._current_rows(self.versions(), parts)

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of ``df``."""
        return [
            partition
            for (partition,) in df.selectExpr(self._part_sql).distinct().collect()
        ]

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in ``keys_df``, reading only the matching partitions."""
        return semi_join(
            self.read(self.parts_of(keys_df) if self.part else None), keys_df, self.key
        )

    def replace(self, df: DataFrame, version_number: int) -> None:
        """Write ``df`` as a full snapshot, preserving its partitioning and sort order in the files."""
        self._write(df, version_number, "snapshot")

    def upsert(self, df: DataFrame, version_number: int) -> None:
        """Upsert ``df`` by key, aggregating it into the existing rows if ``fold`` is set.

        Every ``max_change_sets`` versions of one level are compacted into one of the next. Compaction touches only
        those versions, so a row is rewritten a logarithmic number of times regardless of table size.
        """
        self._write(self._folded(df) if self.fold else df, version_number, "changes")
        while (
            len(recent := self.versions()[-self.max_change_sets :])
            == self.max_change_sets
            > 1
        ):
            if recent[0].level != recent[-1].level:
                break
            self._write(
                self._current_rows(recent),
                recent[-1].number,
                f"merged{recent[-1].level + 1}",
                by_part=True,
            )

    def changes(self, version_number: int) -> DataFrame:
        """Return the change set written by one upsert."""
        return self._scan([self._folder_of(version_number, "changes")]).drop("_version")

    @property
    def _part_sql(self) -> str:
        return f"coalesce({self.part}, 0) AS part"

    def _write(
        self, df: DataFrame, version_number: int, kind: str, by_part: bool = False
    ) -> None:
        """Write one version. ``by_part`` rebalances by partition to avoid a small file per task and partition."""
        versioned_df = conform_to_schema(df, self.schema).withColumn(
            "_version", lit(version_number).cast("bigint")
        )
        if self.part:
            versioned_df = versioned_df.selectExpr("*", self._part_sql)
            versioned_df = (
                versioned_df.hint("rebalance", "part") if by_part else versioned_df
            )
        if not write_once(
            versioned_df,
            self._folder_of(version_number, kind),
            *(["part"] if self.part else []),
        ):
            # A retried micro-batch commits its aggregation state only if its rows are consumed.
            versioned_df.write.format("noop").mode("append").save()

    def _folded(self, df: DataFrame) -> DataFrame:
        agg_exprs = (agg_func(name).alias(name) for name, agg_func in self.fold.items())
        return df.groupBy(*self.key).agg(*agg_exprs).select(*self.schema)

    def _current_rows(
        self, versions: Sequence[Version], parts: Collection[int] | None = None
    ) -> DataFrame:
        paths = [version.folder for version in versions]
        if self.fold and len(versions) > 1:
            return self._folded(self._scan(paths, parts))
        base_df = self._scan(paths[:1], parts)
        if len(versions) <= 1:
            return base_df.drop("_version")
        changes_df = self._scan(paths[1:], parts)
        latest_version = F.max("_version").over(Window.partitionBy(*self.key))
        latest_df = (
            changes_df.withColumn("_newest", latest_version)
            .filter("_version = _newest")
            .drop("_newest")
        )
        return (
            anti_join(base_df, changes_df, self.key)
            .unionByName(latest_df)
            .drop("_version")
        )

    def _scan(
        self, paths: Sequence[str], parts: Collection[int] | None = None
    ) -> DataFrame:
        if parts is not None:
            partition_dirs = {f"part={partition}" for partition in parts}
            listings = (
                (folder, folders.list_folder(self.spark, folder)) for folder in paths
            )
            paths = [
                f"{folder}/{name}"
                for folder, names in listings
                for name in names
                if name in partition_dirs
            ]
        schema = {**self.schema, "_version": "bigint"}
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _stored_versions(self) -> list[Version]:
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                folders.list_folder(self.spark, self.folder),
            ),
        )
        return sorted(
            Version(
                int(match[1]),
                _SNAPSHOT_LEVEL if match[2] else int(match[3] or 0),
                f"{self.folder}/{match[0]}",
            )
            for match in matches
        )

    def _folder_of(self, version_number: int, kind: str) -> str:
        return f"{self.folder}/{version_number:010d}-{kind}"

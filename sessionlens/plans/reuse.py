"""Materialization and caching of reused intermediate results."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, count, inline, struct

from sessionlens.sources.folders import ScratchFolder, qualify_path

_SCRATCH_FOLDER_BY_TABLE: WeakKeyDictionary[DataFrame, ScratchFolder] = (
    WeakKeyDictionary()
)
_TRACKED_TABLES: ContextVar[tuple[list[DataFrame], ...]] = ContextVar(
    "tracked_tables", default=()
)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a shared scratch folder as Parquet and read them back.

    The result survives executor loss and has no lineage. Unlike a checkpoint, it also has accurate size statistics,
    so Spark broadcasts it only when it is small and size estimates do not compound across iterations.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark)
    rows.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(folder.location)
    return _register_materialized(
        spark.read.schema(rows.schema).parquet(folder.location), folder
    )


def materialize_bucketed(rows: DataFrame, buckets: int, *key_cols: str) -> DataFrame:
    """Materialize the rows bucketed by ``key_cols``, one file per bucket, so joins on that key don't reshuffle them."""
    spark = rows.sparkSession
    table_name = f"sessionlens_scratch_{uuid.uuid4().hex}"
    folder = ScratchFolder(spark)
    writer = (
        rows.repartition(buckets, *key_cols)
        .write.bucketBy(buckets, *key_cols)
        .sortBy(*key_cols)
    )
    writer.saveAsTable(table_name, "parquet", path=qualify_path(spark, folder.location))
    # Spark reads bucketing metadata only from the catalog. Dropping the table is safe: the DataFrame retains the
    # metadata, and an external table's files are not deleted.
    materialized = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return _register_materialized(materialized, folder)


def release(*tables: DataFrame) -> None:
    """Delete the files backing materialized tables, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _SCRATCH_FOLDER_BY_TABLE.pop(table, None):
            folder.remove()


@contextmanager
def tracking_tables() -> Iterator[list[DataFrame]]:
    """Yield a list that collects the tables materialized by this thread within the ``with`` block."""
    tables: list[DataFrame] = []
    token = _TRACKED_TABLES.set((*_TRACKED_TABLES.get(), tables))
    try:
        yield tables
    finally:
        _TRACKED_TABLES.reset(token)


def materialize_measured(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and compute aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized, observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows and count them in the same pass."""
    materialized, metrics = materialize_measured(rows, rows_written=count("*"))
    return materialized, metrics["rows_written"]


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    With ``withColumns``, predicate pushdown would inline the expressions into the filter and evaluate them twice.
    The optimizer cannot push that filter below a generator.
    """
    return rows.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows for the duration of a ``with`` block. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _register_materialized(df: DataFrame, folder: ScratchFolder) -> DataFrame:
    _SCRATCH_FOLDER_BY_TABLE[df] = folder
    for tables in _TRACKED_TABLES.get():
        tables.append(df)
    return df

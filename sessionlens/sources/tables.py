"""Utilities for reading, registering and safely writing Parquet and catalog tables."""

import hashlib
import secrets
import threading

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from sessionlens.sources import folders
from sessionlens.sources.schemas import (
    INPUT_SCHEMAS,
    Schema,
    conform_to_schema,
    to_ddl,
    create_empty_df,
)

_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# CREATE TABLE IF NOT EXISTS is not atomic, so threads registering the same table would race.
_CATALOG_LOCK = threading.RLock()


class TableError(ValueError):
    """Raised when a catalog table does not exist, is missing a column, or cannot be replaced."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    schema = INPUT_SCHEMAS[name]
    return (
        spark.read.schema(to_ddl(schema))
        .parquet(table_path(data_dir, name))
        .selectExpr(*schema)
    )


def read_or_empty(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet directory, or return an empty DataFrame if it does not exist."""
    if not folders.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(path).selectExpr(*schema)


def read_catalog_input(
    spark: SparkSession, name: str, database: str | None = None
) -> DataFrame:
    """Read an input table from the catalog, widening narrower column types to the declared ones."""
    return read_catalog_table(
        spark, f"{database}.{name}" if database else name, INPUT_SCHEMAS[name]
    )


def read_catalog_table(spark: SparkSession, table: str, schema: Schema) -> DataFrame:
    """Read a catalog table or view and conform it to ``schema``. Raise ``TableError`` if it or a column is missing."""
    if not spark.catalog.tableExists(table):
        raise TableError(f"There is no table {table}.")
    df = spark.table(table)
    if missing_columns := [
        name for name in schema if name not in map(str.lower, df.columns)
    ]:
        raise TableError(
            f"Table {table} lacks these columns: {', '.join(missing_columns)}."
        )
    return conform_to_schema(df, schema)


def get_or_create_database(spark: SparkSession, path: str) -> str:
    """Return the name of the catalog database for ``path``, creating the database on first use."""
    digest = hashlib.sha256(folders.qualify_path(spark, path).encode()).hexdigest()
    database = f"sessionlens_{digest[:16]}"
    if not spark.catalog.databaseExists(database):
        location = folders.qualify_path(
            spark, folders.new_shared_path(spark, "database")
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{location}}",
            location=location,
        )
    return database


def register_external_table(
    spark: SparkSession,
    table: str,
    schema: Schema,
    path: str,
    partition_column: str | None = None,
) -> None:
    """Register a Parquet location as an external table, unless the table already exists."""
    partitioning = f"PARTITIONED BY ({partition_column})" if partition_column else ""
    statement = f"CREATE TABLE IF NOT EXISTS {table} ({to_ddl(schema)}) USING parquet {partitioning} LOCATION {{folder}}"
    with _CATALOG_LOCK:
        spark.sql(statement, folder=folders.qualify_path(spark, path))
    if partition_column and folders.exists(spark, path):
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def publish_table(
    spark: SparkSession,
    table: str,
    schema: Schema,
    path: str,
    partition_column: str | None = None,
) -> None:
    """Register a Parquet location as an external table, replacing the table if it points elsewhere.

    Files at the old location are preserved. Managed tables are rejected because dropping one deletes its data.
    """
    with _CATALOG_LOCK:
        if spark.catalog.tableExists(table):
            metadata = {
                row.col_name: row.data_type
                for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
            }
            if metadata.get("Type") != "EXTERNAL":
                raise TableError(f"{table} exists and is not an external table.")
            if metadata["Location"].replace("///", "/") != folders.qualify_path(
                spark, path
            ):
                spark.sql(f"DROP TABLE {table}")
        register_external_table(spark, table, schema, path, partition_column)


def register_and_read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Register inputs in ``data_dir`` as external tables, without copying data, and read them from the catalog."""
    database = get_or_create_database(spark, data_dir)
    for name in names:
        path = table_path(data_dir, name)
        partitioned = any(
            child.startswith("date=") for child in folders.list_folder(spark, path)
        )
        register_external_table(
            spark,
            f"{database}.{name}",
            INPUT_SCHEMAS[name],
            path,
            "date" if partitioned else None,
        )
    return [read_catalog_input(spark, name, database) for name in names]


def write_once(
    df: DataFrame, path: str, *partition_columns: str, **options: str | int
) -> bool:
    """Write ``df`` as Parquet unless an earlier write to ``path`` completed. Return whether it was written."""
    if is_complete(df.sparkSession, path):
        return False
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **{_SUCCESS_MARKER_SETTING: True}, **options
    )
    (writer.partitionBy(*partition_columns) if partition_columns else writer).parquet(
        path
    )
    return True


def is_complete(spark: SparkSession, path: str) -> bool:
    return folders.exists(spark, f"{path}/_SUCCESS")


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that commits only its own output.

    Hadoop's output committer commits every completed task under its application attempt ID, including tasks
    left behind by a killed job. A random attempt ID isolates this write from that orphaned output.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def write_table(
    df: DataFrame, path: str, partition_column: str | None = None
) -> DataFrame:
    """Write ``df`` as a Parquet table and return the resulting table.

    An unpartitioned table is fully overwritten. In a partitioned table, only partitions present in ``df`` are replaced.
    """
    writer = df.write.mode("overwrite")
    if partition_column:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            partition_column
        )
    writer.parquet(path)
    return read_or_empty(df.sparkSession, path, dict(df.dtypes))


def overwrite_partitions(
    df: DataFrame, path: str, partitions_df: DataFrame
) -> DataFrame:
    """Overwrite the partitions listed in ``partitions_df`` with ``df``, preserve the rest, and return the table.

    ``partitions_df`` must contain only the partition column, with values that need no escaping in a directory name.
    """
    spark, (partition_column,) = df.sparkSession, partitions_df.columns
    existing_dirs = set(folders.list_folder(spark, path))
    # Dynamic partition overwrite skips partitions with no incoming rows, so truncate those explicitly.
    for (value,) in (
        partitions_df.subtract(df.select(partition_column)).collect()
        if existing_dirs
        else ()
    ):
        if f"{partition_column}={value}" in existing_dirs:
            write_table(
                df.drop(partition_column).limit(0), f"{path}/{partition_column}={value}"
            )
    return write_table(df, path, partition_column)

"""Helpers for building small test tables."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sessionlens.sources.schemas import ACTION_SCHEMA, INPUT_SCHEMAS, Schema, to_ddl

Rows = Iterable[tuple | Mapping[str, object]]

START_TIME = datetime(2024, 3, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_df(spark: SparkSession, schema: Schema | str, rows: Rows) -> DataFrame:
    """Build a DataFrame from tuples or mappings (missing keys become null). ``schema`` may name an input table."""
    schema = INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), to_ddl(schema))


def write_parquet_file(path: Path, table_name: str, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(INPUT_SCHEMAS[table_name], rows), path)


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write every input table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_parquet_file(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def timestamp_at(second: int) -> datetime:
    return START_TIME + timedelta(seconds=second)


def make_action(
    session_id: str | None, second: int = 0, **columns
) -> dict[str, object]:
    """Build an action for user 1 at ``second`` seconds after ``START_TIME``, with ``date`` set to the event date."""
    time = timestamp_at(second)
    return {
        "date": str(time.date()),
        "user_id": 1,
        "session_id": session_id,
        "action_time": str(time),
        **columns,
    }


def log_line(row: Mapping[str, object]) -> str:
    """Serialize an action in the log collector's delimited format."""
    return "\x01".join(
        [
            *(
                "null" if row.get(name) is None else str(row[name])
                for name in ACTION_SCHEMA
            ),
            "7",
        ]
    )


def _to_arrow_table(schema: Schema, rows: Rows) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]),
    )

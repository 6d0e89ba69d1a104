"""Hive-style delimited text: one row per line, with no header, quoting, escaping or trimming."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    lit,
    nullif,
    split,
)

from sessionlens.functions.charsets import UTF_8, with_decoded
from sessionlens.sources.schemas import Schema
from sessionlens.sources.text_files import read_byte_lines

# Field delimiter and null marker.
SEPARATOR = "\x01"
NULL_TEXT = "null"


def serialize_row(schema: Schema) -> Column:
    """Serialize a row as one delimited line."""
    fields = (coalesce(col(name).cast("string"), lit(NULL_TEXT)) for name in schema)
    return concat_ws(SEPARATOR, *fields)


def is_serializable(schema: Schema) -> Column:
    """Check that no value in the row contains a delimiter or line break, which the format cannot escape."""
    text = concat_ws("", *(name for name, dtype in schema.items() if dtype == "string"))
    return ~(text.contains(SEPARATOR) | text.contains("\r") | text.contains("\n"))


def split_line(line: Column) -> Column:
    return split(line, SEPARATOR)


def parse_fields(fields: Column, schema: Schema) -> dict[str, Column]:
    """Parse the leading fields of a split line into the schema's columns. Malformed numbers become null."""
    return {
        name: nullif(get(fields, index), lit(NULL_TEXT)).try_cast(dtype)
        for index, (name, dtype) in enumerate(schema.items())
    }


def read_lines(
    spark: SparkSession,
    path: str,
    charset: str = UTF_8,
    file_filter: Column | None = None,
) -> DataFrame:
    """Return the output of ``read_byte_lines`` with a decoded ``line`` column, null if invalid in ``charset``.

    A trailing carriage return is stripped as part of the line ending, since values cannot contain one.
    """
    lines_df = with_decoded(
        read_byte_lines(spark, path, file_filter), "raw", "line", charset
    )
    return lines_df.withColumn(
        "line", expr(r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)")
    )


class DelimitedText(NamedTuple):
    """Parsed ``rows``, plus the ``undecodable`` lines with their file positions and raw bytes."""

    rows: DataFrame
    undecodable: DataFrame


def read_delimited(
    spark: SparkSession, path: str, schema: Schema, charset: str = UTF_8
) -> DelimitedText:
    """Read a directory of delimited text into typed rows. Extra trailing fields are ignored."""
    lines_df = read_lines(spark, path, charset)
    fields_df = lines_df.filter("line IS NOT NULL").select(
        split_line(col("line")).alias("fields")
    )
    parsed_df = fields_df.withColumns(parse_fields(col("fields"), schema)).drop(
        "fields"
    )
    return DelimitedText(parsed_df, lines_df.filter("line IS NULL").drop("line"))

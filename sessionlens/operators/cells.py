"""Conversion of rows to cells for a wide-column store."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    reverse,
    struct,
    when,
)

from sessionlens.sources.schemas import Schema

COLUMN_FAMILY = "cf1"

CELL_SCHEMA: Schema = {
    "row_key": "string",
    "family": "string",
    "qualifier": "string",
    "value": "string",
}


def row_key(column: str = "id") -> Column:
    """Reverse an id's digits to build a row key, spreading sequential ids over the key space to avoid hotspots."""
    return reverse(col(column).cast("string"))


def to_cells(
    df: DataFrame,
    key: str = "id",
    family: str = COLUMN_FAMILY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Unpivot each row into string cells in qualifier order. Columns in ``carry`` are passed through to every cell."""
    return _explode_cells(df.withColumn("row_key", row_key(key)), family, carry)


def to_sorted_cells(
    df: DataFrame, key: str = "id", family: str = COLUMN_FAMILY
) -> DataFrame:
    """Convert rows to globally sorted cells, with each row key in one partition. Rows are sorted before exploding."""
    keyed_df = df.withColumn("row_key", row_key(key))
    return _explode_cells(
        keyed_df.repartitionByRange("row_key").sortWithinPartitions("row_key"),
        family,
        (),
    )


def sort_cells(cells: DataFrame) -> DataFrame:
    """Sort existing cells globally, keeping each row key in one partition."""
    return cells.repartitionByRange("row_key").sortWithinPartitions(
        "row_key", "qualifier"
    )


def region_index(split_keys: Sequence[str]) -> Column:
    """Count the split keys less than or equal to a cell's ``row_key`` in byte order, using binary search."""
    keys = _key_array(split_keys)
    steps = [1 << power for power in reversed(range(len(split_keys).bit_length() + 1))]

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(keys, index + step - 1) <= col("row_key"), index + step
        ).otherwise(index)

    return aggregate(lit(steps), lit(0), advance)


def region_bounds(spark: SparkSession, split_keys: Sequence[str]) -> DataFrame:
    """Return each ``region`` with its inclusive ``start_key`` and exclusive ``end_key``. Null means unbounded."""
    keys = _key_array(split_keys)
    region = col("id").cast("int")
    regions = spark.range(len(split_keys) + 1, numPartitions=1)
    return regions.select(region, get(keys, region - 1), get(keys, region)).toDF(
        "region", "start_key", "end_key"
    )


def _key_array(split_keys: Sequence[str]) -> Column:
    if len(set(split_keys)) < len(split_keys) or not all(
        isinstance(key, str) and key for key in split_keys
    ):
        raise ValueError("Split keys must be distinct texts, and none may be empty.")
    return lit(sorted(split_keys, key=str.encode)).cast("array<string>")


def _explode_cells(keyed_df: DataFrame, family: str, carry: Sequence[str]) -> DataFrame:
    def build_cell(qualifier: str) -> Column:
        value = coalesce(col(qualifier).cast("string"), lit(""))
        return struct(
            lit(family).alias("family"),
            lit(qualifier).alias("qualifier"),
            value.alias("value"),
        )

    qualifiers = sorted(set(keyed_df.columns) - {"row_key", *carry})
    return keyed_df.select(
        "row_key", inline(array(*map(build_cell, qualifiers))), *carry
    )

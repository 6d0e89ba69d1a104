"""Null-safe joins, in which null join keys match each other."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key has a match in ``other``."""
    return _null_safe_join(rows, other, key, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key has no match in ``other``."""
    return _null_safe_join(rows, other, key, "left_anti")


def join_group_aggregates(
    rows: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to each row, like a window function but without sending a hot key to a single task.

    The join key is wrapped in a struct, so the join does not reuse the aggregation's shuffle and Spark can split
    skewed partitions.
    """
    per_key = rows.groupBy(*key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    per_key = per_key.select(struct(*key).alias("_key"), *aggregates)
    return rows.join(per_key, struct(*key) == col("_key")).drop("_key")


def _null_safe_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on keys wrapped in structs, whose null fields compare as equal."""
    return rows.join(
        other.select(struct(*key).alias("_key")), struct(*key) == col("_key"), how
    )

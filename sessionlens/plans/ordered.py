"""Running aggregates, row numbering and top-N queries that avoid sorting a hot key in a single task."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from sessionlens.plans.reuse import materialize

SortOrder = Sequence[Column | str]

ROWS_PER_TASK = 1_000_000
_TOP_N_SHARDS = 256


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    agg_fn: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: SortOrder,
    block: Column,
    inclusive: bool = True,
) -> DataFrame:
    """Add column ``name`` with the running ``agg_fn`` (``F.sum``, ``F.min`` or ``F.max``) of ``value`` per key.

    ``block`` sub-partitions each key and must be non-decreasing in ``order``, such as the hour of a timestamp.
    Blocks are sorted independently, each starting with a carry-in row that holds the aggregate of the preceding
    blocks. Only the block aggregates, one row per block, are shuffled to a single task.
    """
    return with_running_aggregates(
        rows,
        {name: value},
        agg_fn,
        keys=keys,
        order=order,
        block=block,
        inclusive=inclusive,
    )


def with_running_aggregates(
    rows: DataFrame,
    values: Mapping[str, Column],
    agg_fn: Callable[[str], Column],
    *,
    keys: Sequence[str],
    order: SortOrder,
    block: Column,
    inclusive: bool = True,
) -> DataFrame:
    """Add several running aggregates that share the same shuffles. See ``with_running_aggregate``."""
    data_rows = rows.withColumns({"_block": block, "_own": lit(True), **values})
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_rows = (
        data_rows.groupBy(*keys, "_block")
        .agg(*(agg_fn(name).alias(name) for name in values))
        .withColumns(
            {
                **{name: agg_fn(name).over(preceding_blocks) for name in values},
                "_own": lit(False),
            }
        )
        .filter(reduce(operator.or_, map(isnotnull, values)))
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_own", *order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        data_rows.unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumns({name: agg_fn(name).over(running_window) for name in values})
        .filter("_own")
        .drop("_block", "_own")
    )


def number_rows(
    rows: DataFrame, order: SortOrder, keys: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add 1-based row numbers per key, or globally if ``keys`` is empty.

    Range partitioning produces evenly sized partitions, splitting even hot keys and runs of identical rows.
    The partitions are sorted, numbered and then materialized, because their bounds are sampled and would change
    on recomputation. Adding one offset per key and partition gives the final row numbers.
    """
    sorted_df = materialize(
        # Sort first so that tie-breakers are deterministic across task retries.
        rows.sortWithinPartitions(*keys, *order)
        .withColumn("_tie", monotonically_increasing_id())
        .repartitionByRange(*keys, *order, "_tie")
        .sortWithinPartitions(*keys, *order, "_tie")
        .withColumn("_run", struct(*keys, spark_partition_id().alias("_slice")))
        .withColumn(name, monotonically_increasing_id())
        .drop("_tie")
    )
    running_window = Window.partitionBy(*(f"_run.{key}" for key in keys)).orderBy(
        "_run._slice"
    )
    offsets = materialize(
        sorted_df.groupBy("_run")
        .agg(count("*").alias("rows"), F.max(name).alias("last"))
        .select(
            "_run", (F.sum("rows").over(running_window) - col("last")).alias("_offset")
        )
    )
    return (
        sorted_df.join(offsets, "_run")
        .withColumn(name, col(name) + col("_offset"))
        .drop("_run", "_offset")
    )


def number_in_blocks(
    rows: DataFrame,
    order: SortOrder,
    keys: Sequence[str],
    block: Column,
    rows_per_task: int = ROWS_PER_TASK,
    is_large: Column | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` per key, shuffling the rows only once.

    Keys with more than ``rows_per_task`` rows are split by ``block``, which must be non-decreasing in ``order``,
    and each block is sorted independently. This affects the partitioning but not the row numbers. If the hot keys
    are already known, pass ``is_large``, a predicate on the key columns, to skip the scan that counts rows per key.
    """
    keyed_df = rows.withColumn("_key", struct(*keys)).withColumn(
        "_piece", struct("_key", block.alias("_block"))
    )
    if is_large is None:
        hot_keys = materialize(
            keyed_df.groupBy("_key").count().filter(col("count") > rows_per_task)
        )
        hot_key_rows = keyed_df.join(hot_keys, "_key", "left_semi")
    else:
        hot_key_rows = keyed_df.filter(is_large)
    running_window = Window.partitionBy("_piece._key").orderBy("_piece._block")
    offsets = materialize(
        hot_key_rows.groupBy("_piece")
        .count()
        .select(
            "_piece",
            (F.sum("count").over(running_window) - col("count")).alias("_offset"),
        )
    )
    position_in_block = row_number().over(
        Window.partitionBy(*keys, "_offset").orderBy(*order)
    )
    return (
        keyed_df.join(offsets, "_piece", "left")
        .withColumn("position", coalesce("_offset", lit(0)) + position_in_block)
        .drop("_key", "_piece", "_offset")
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int,
    name: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1.

    Up to ``windowGroupLimitThreshold``, Spark reduces each input partition to ``limit`` rows per key before the
    shuffle. For larger limits, a first top-N pass over hash shards of each key gives the same protection from skew.
    """

    def take_top_n(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn(name, position).filter(col(name) <= limit)

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = take_top_n(
            rows, *keys, pmod(xxhash64(*rows.columns), lit(_TOP_N_SHARDS))
        )
    return take_top_n(rows, *keys)

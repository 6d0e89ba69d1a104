"""Exact co-occurrence counts, computed as a tiled product of the group-by-item matrix with itself."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from sessionlens.plans.reuse import materialize, materialize_measured

TILE_SIZE = 256


def count_co_occurrences(
    group_items: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """For each co-occurring pair ``item_a < item_b``, sum the weights of the groups containing both as ``together``.

    ``group_items`` has one row per ``group`` and ``item``, with the group's ``weight``. Each group is hashed into
    tiles of about ``tile_size`` items. A task processes at most two of a group's tiles at a time, so large groups
    are distributed across the cluster. Only tiles and partial sums are shuffled.
    """
    # A separate struct key stops the join from reusing an aggregation's shuffle, so Spark can split skewed partitions.
    join_key = struct("group")
    tile_counts = group_items.groupBy(join_key.alias("split_group")).agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tiles, metrics = materialize_measured(
        group_items.join(
            materialize(tile_counts.filter("tiles > 1")),
            join_key == col("split_group"),
            "left",
        )
        .fillna({"tiles": 1})
        .groupBy(
            "group", "weight", "tiles", pmod(xxhash64("item"), "tiles").alias("tile")
        )
        .agg(sort_array(collect_list("item")).alias("items")),
        any_split=bool_or(col("tiles") > 1),
    )
    pairs = _pairs_within_tiles(tiles)
    if metrics["any_split"]:
        pairs = pairs.unionByName(_pairs_across_tiles(tiles))
    return pairs.groupBy("item_a", "item_b").agg(F.sum("weight").alias("together"))


def _pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    """Generate item pairs within each tile. Identical tiles from different groups are merged and exploded once."""
    later_items = F.slice("items", col("index") + 2, size("items"))
    return (
        tiles.filter(size("items") > 1)
        .groupBy("items")
        .agg(F.sum("weight").alias("weight"))
        .select("weight", "items", posexplode("items").alias("index", "item_a"))
        .select("weight", "item_a", explode(later_items).alias("item_b"))
    )


def _pairs_across_tiles(tiles: DataFrame) -> DataFrame:
    """Generate item pairs across the tiles of each group, using a distinct join key for each pair of tiles."""
    join_keys = ["group", "low", "high"]
    # Tiles are small but expensive to process, so their partitions must not be coalesced by size.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    low_tiles = tiles.filter("tile < tiles - 1").selectExpr(
        "group",
        "tile AS low",
        "explode(sequence(tile + 1, tiles - 1)) AS high",
        "weight",
        "items",
    )
    high_tiles = tiles.filter("tile > 0").selectExpr(
        "group",
        "explode(sequence(0L, tile - 1)) AS low",
        "tile AS high",
        "items AS others",
    )
    return (
        low_tiles.repartition(num_partitions, *join_keys)
        .join(
            high_tiles.repartition(num_partitions, *join_keys).hint("merge"), join_keys
        )
        .select("weight", "others", explode("items").alias("item"))
        .select("weight", "item", explode("others").alias("other"))
        .select(
            "weight",
            least("item", "other").alias("item_a"),
            greatest("item", "other").alias("item_b"),
        )
    )

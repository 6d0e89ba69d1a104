"""Reshard a corpus to a new shard count or new shard sizes while moving as few bytes as possible.

A minimum-cost flow from the old sizes to the new capacities determines how many bytes move between shards.
Each flow path becomes a transfer of one block of consecutive rows. Only shards that send or receive a block are
rewritten, and a manifest lists both rewritten and unchanged shards. The plan has a few rows per shard, and no
text is shuffled as long as the plan is small enough for Spark to broadcast.
"""

from collections import Counter
from collections.abc import Callable, Hashable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, octet_length, struct

from sessionlens.llm.columns import or_empty
from sessionlens.llm.flow import Arc, min_cost_max_flow
from sessionlens.llm.shard_files import (
    Location,
    Shards,
    read_shards,
    create_local_dataframe,
    write_manifest,
)
from sessionlens.plans.ordered import with_running_aggregate
from sessionlens.plans.reuse import materialize
from sessionlens.sources.folders import qualify_path

ROW_OVERHEAD_BYTES = 16


class Transfer(NamedTuple):
    """A block of ``rows`` consecutive rows totalling ``size`` bytes. Rows that stay have ``origin == target``."""

    origin: int
    origin_slot: int
    target: int
    target_slot: int
    rows: int
    size: int


class Resharding(NamedTuple):
    """The result of resharding. ``rows`` covers every shard in the manifest, both ``rewritten`` and unchanged."""

    rows: DataFrame
    transfers: list[Transfer]
    rewritten: list[int]

    @property
    def moved_bytes(self) -> int:
        return sum(
            transfer.size
            for transfer in self.transfers
            if transfer.origin != transfer.target
        )


def row_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (zero if null) plus a fixed per-row overhead."""
    return octet_length(or_empty("text")).cast("bigint") + ROW_OVERHEAD_BYTES


def plan_flows(
    sizes: dict[int, int],
    capacities: Sequence[int],
    get_zone: Callable[[int], Hashable] = lambda shard: 0,
) -> dict[tuple[int, int], int]:
    """Compute the number of bytes to send from each old shard to each new shard.

    The cost per byte is zero to stay in place, one to move within a zone (a rack or a region) and two to move across
    zones. The plan therefore minimizes the bytes moved first, and cross-zone traffic second. Moves are routed through
    one hub per zone, which keeps the flow network linear in the number of shards.
    """
    total_bytes = sum(sizes.values())
    if sum(capacities) < total_bytes or min(capacities, default=0) < 0:
        raise ValueError(
            f"The capacities must not be negative, and must hold {total_bytes} bytes together."
        )
    arcs = []
    for shard, size in sorted(sizes.items()):
        arcs += [
            Arc("source", ("old", shard), size),
            Arc(("old", shard), ("zone", get_zone(shard)), size, cost=1),
        ]
    for shard, capacity in enumerate(capacities):
        new_node = ("new", shard)
        arcs += [
            Arc(("old", shard), new_node, total_bytes),
            Arc(("zone", get_zone(shard)), new_node, total_bytes),
            Arc(new_node, "sink", capacity),
        ]
    for zone in dict.fromkeys(map(get_zone, [*sorted(sizes), *range(len(capacities))])):
        arcs += [
            Arc(("zone", zone), "backbone", total_bytes, cost=1),
            Arc("backbone", ("zone", zone), total_bytes),
        ]
    flows: Counter[tuple[int, int]] = Counter()
    for ((_, origin), *_, (_, target)), amount in min_cost_max_flow(
        arcs, "source", "sink"
    ):
        flows[origin, target] += amount
    return dict(flows)


def reshard(
    shards: Shards,
    capacities: int | Sequence[int],
    folder: str,
    get_zone: Callable[[int], Hashable] = lambda shard: 0,
) -> Resharding:
    """Redistribute rows into new shards and write the changed shards to ``folder``, which must not exist yet.

    Requires a ``text`` column. ``capacities`` is either the size in bytes of each new shard or a number of equally
    sized shards. Slots stay contiguous and rows keep their relative order within a shard. Existing files are never
    modified, and an unchanged shard is written only if it has no location. ``read_shards`` needs only ``folder`` to
    load all shards.

    Rows are never split: each is assigned by its middle byte, so a shard may deviate from its capacity by half a row
    per block boundary, and a very long text may leave a shard empty. Ids and text content do not otherwise affect
    placement, so nulls, duplicate texts and duplicate rows get no special handling. All other columns are preserved.
    Empty input produces no shards.
    """
    df, spark = shards.rows, shards.rows.sparkSession
    row_sizes_df = materialize(df.select("shard", "slot", row_size().alias("size")))
    sizes = dict(row_sizes_df.groupBy("shard").sum("size").collect())
    if isinstance(capacities, int):
        capacities = [
            (sum(sizes.values()) + shard) // capacities for shard in range(capacities)
        ]
    transfers = _flows_to_transfers(
        row_sizes_df, plan_flows(sizes, capacities, get_zone)
    )

    affected_shards = {
        shard
        for transfer in transfers
        if transfer.origin != transfer.target
        for shard in (transfer.origin, transfer.target)
    }
    affected_shards |= sizes.keys() - shards.locations.keys()
    transfers_df = create_local_dataframe(
        spark, dict.fromkeys(Transfer._fields, "int64"), transfers
    )
    in_block = expr(
        "shard = origin AND slot >= origin_slot AND slot < origin_slot + rows"
    )
    packed_df = df.select(
        struct("*").dropFields("shard", "slot").alias("row"), "shard", "slot"
    )
    reassigned_df = (
        packed_df.filter(_shard_in(affected_shards))
        .join(transfers_df, in_block)
        .selectExpr(
            "row.*",
            "CAST(target AS int) AS shard",
            "target_slot + slot - origin_slot AS slot",
        )
    )
    output_path = qualify_path(spark, f"{folder}/shards")
    reassigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_path, compression="zstd")

    row_counts, byte_counts = Counter(), Counter()
    for transfer in transfers:
        row_counts[transfer.target] += transfer.rows
        byte_counts[transfer.target] += transfer.size
    rewritten_shards = sorted(affected_shards & row_counts.keys())
    locations = shards.locations | {
        shard: Location(f"{output_path}/shard={shard}", True)
        for shard in rewritten_shards
    }
    layout = Shards(df, {shard: locations[shard] for shard in row_counts})
    write_manifest(
        layout,
        folder,
        {shard: (row_counts[shard], byte_counts[shard]) for shard in row_counts},
    )
    return Resharding(read_shards(spark, folder).rows, transfers, rewritten_shards)


def _flows_to_transfers(
    row_sizes_df: DataFrame, flows: dict[tuple[int, int], int]
) -> list[Transfer]:
    """Split each old shard into one byte range per flow, retained bytes first, and assign rows to the ranges."""
    byte_ranges, offsets = [], Counter()
    for origin, target in sorted(flows, key=lambda pair: (pair[0] != pair[1], pair)):
        byte_ranges.append(
            (origin, target, offsets[origin], offsets[origin] + flows[origin, target])
        )
        offsets[origin] += flows[origin, target]
    ranges_df = create_local_dataframe(
        row_sizes_df.sparkSession,
        dict.fromkeys(("origin", "target", "low", "high"), "int64"),
        byte_ranges,
    )
    blocks_df = (
        with_running_aggregate(
            row_sizes_df,
            "end",
            F.sum,
            col("size"),
            keys=["shard"],
            order=["slot"],
            block=expr("slot div 64"),
        )
        .withColumn("middle", expr("end - (size + 1) div 2"))
        .join(ranges_df, expr("shard = origin AND middle >= low AND middle < high"))
        .groupBy("origin", "target")
        .agg(F.min("slot"), count("*"), F.sum("size"))
    )
    transfers, next_slots = [], Counter()
    for origin, target, first_slot, row_count, size in sorted(blocks_df.collect()):
        transfers.append(
            Transfer(origin, first_slot, target, next_slots[target], row_count, size)
        )
        next_slots[target] += row_count
    return transfers


def _shard_in(shard_ids: set[int]) -> Column:
    """Build the shard filter as a SQL ``IN`` predicate, since ``isin`` would make one JVM call per shard."""
    return (
        expr(f"shard IN ({', '.join(map(str, sorted(shard_ids)))})")
        if shard_ids
        else lit(False)
    )

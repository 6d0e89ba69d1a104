"""Near-duplicate detection with SimHash fingerprints and pivot distance tables.

By the triangle inequality, the distance between two fingerprints is at least the difference between their distances
to any reference fingerprint (a pivot). Each fingerprint therefore gets a vector of pivot distances. A candidate pair
is pruned if its vectors differ too much in any coordinate, and only the remaining pairs are compared bit by bit.

An all-pairs comparison is infeasible, so candidates are generated by bucketing. Fingerprints are split into blocks.
``max_distance`` differing bits affect at most that many blocks, so near-duplicates always share a bucket for some
combination of blocks. Bucket sizes are not capped: skewed buckets are split into tiles that are compared pairwise.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from sessionlens.llm.batches import Batches, text_udf, rebatch_by_key
from sessionlens.llm.columns import document_key, edit_documents, shuffle_partitions
from sessionlens.llm.components import connected_component_roots, to_star_links
from sessionlens.llm.sequences import concat_ranges, run_starts
from sessionlens.plans.reuse import materialize, materialize_counted

BITS = 64
# Approximate number of fingerprints sampled per full tile when detecting skewed buckets.
_COUNTED_PER_TILE = 32


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. ``pivots`` and ``tile_size`` affect only performance, never the result."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    pivots: int = 32
    tile_size: int = 1024

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_distance < BITS // 4
            or min(self.shingle_words, self.pivots, self.tile_size) < 1
        ):
            raise ValueError(
                f"max_distance must be from 0 to {BITS // 4 - 1}, and the sizes positive."
            )


def fingerprint(
    text: Column | str, settings: SimHashSettings = SimHashSettings()
) -> Column:
    """Compute a text's SimHash as a signed integer: the bits set in more than half of its XXH64 shingle hashes.

    ASCII letters are lowercased and whitespace is collapsed. A text shorter than ``shingle_words`` is a single shingle,
    and a null or blank text has fingerprint zero. Long texts are never truncated.
    """
    return text_udf(partial(_fingerprints, settings=settings), "bigint")(text)


def near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Null and blank texts are matched like any others. Rows with a null or duplicate id are matched on their own text.
    A group with only null ids has a null ``component_id``. Other columns are ignored. Empty input gives empty output.
    """
    return _assign_duplicate_groups(documents, settings).selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the lowest id (nulls last), with all its columns."""
    groups_df = materialize(
        _assign_duplicate_groups(documents, settings).select("key", "first")
    )
    # Most documents are their group's representative and have a single row, so they need no deduplication.
    duplicates_df = (
        groups_df.groupBy("key", "first").count().filter("key <> first OR count > 1")
    )

    def keep_representatives(df: DataFrame, keys_df: DataFrame) -> DataFrame:
        representatives_df = df.join(keys_df, "key", "left").filter(
            "first IS NULL OR key = first"
        )
        # The join output is already partitioned by key, so this window does not shuffle the text again.
        row_number = F.row_number().over(Window.partitionBy("key").orderBy(lit(0)))
        return representatives_df.withColumn("copy", row_number).filter("copy = 1")

    return edit_documents(documents, duplicates_df, keep_representatives)


def find_near_duplicate_links(
    fingerprints: DataFrame, count: int, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges from ``id`` to ``root`` for ``count`` distinct fingerprints.

    The edges form the same connected components as the full set of near-duplicate pairs.
    """
    masks = lit(_bucket_masks(count, settings.max_distance)).cast("array<bigint>")
    buckets = explode(
        transform(
            masks, lambda mask: xxhash64(mask, mask.bitwiseAND(col("fingerprint")))
        )
    )
    bucketed_df = fingerprints.select("fingerprint", buckets.alias("bucket"))

    # Bucket sizes only affect load balancing, so estimate them from a sample to avoid a full shuffle.
    sample_stride = max(1, settings.tile_size // _COUNTED_PER_TILE)
    skewed_buckets_df = materialize(
        bucketed_df.filter(
            pmod(xxhash64(lit("estimate"), "fingerprint"), lit(sample_stride)) == 0
        )
        .groupBy("bucket")
        .agg(ceil(F.count("*") * sample_stride / settings.tile_size).alias("tiles"))
        .filter("tiles > 1")
    )
    return (
        bucketed_df.join(skewed_buckets_df, "bucket", "left")
        .fillna({"tiles": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), tiles) AS tile",
            "explode(sequence(0L, tiles - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(bucket, least(tile, other), greatest(tile, other)) AS meeting",
            "CAST(sign(tile - other) AS tinyint) AS side",
            "fingerprint",
        )
        .repartition(shuffle_partitions(fingerprints), "meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(
            partial(_link_candidate_groups, settings=settings), "id bigint, root bigint"
        )
        .distinct()
    )


def pivot_distances(fingerprints: np.ndarray, settings: SimHashSettings) -> np.ndarray:
    """Return the Hamming distance matrix, with one row per fingerprint and one column per pivot."""
    pivots = np.random.default_rng(settings.seed).integers(
        2**BITS, size=settings.pivots, dtype=np.uint64
    )
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots).astype(
        np.int8
    )


def _assign_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the key of its group's representative as ``first``."""
    fingerprints_df = materialize(
        documents.select(
            document_key().alias("key"),
            fingerprint("text", settings).alias("fingerprint"),
        )
    )
    ranked_df = fingerprints_df.selectExpr(
        "fingerprint", "struct(key.doc_id IS NULL AS nameless, key) AS rank"
    )
    distinct_df, count = materialize_counted(
        ranked_df.groupBy("fingerprint").agg(
            F.min("rank").alias("rank"), F.count("*").alias("rows")
        )
    )
    roots_df = connected_component_roots(
        find_near_duplicate_links(distinct_df, count, settings)
    ).withColumnRenamed("id", "fingerprint")
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups_df = components_df.groupBy("root").agg(
        F.min("rank")["key"].alias("first"), F.sum("rows").alias("members")
    )
    representatives_df = components_df.join(
        materialize(groups_df.filter("members > 1")), "root"
    ).select("fingerprint", "first")
    return fingerprints_df.join(
        materialize(representatives_df), "fingerprint", "left"
    ).withColumn("first", coalesce("first", "key"))


def _fingerprints(texts: list[bytes], settings: SimHashSettings) -> pa.Array:
    normalized_texts = [b" ".join(text.lower().split()) for text in texts]
    word_counts = np.array(
        [text.count(b" ") + 1 for text in normalized_texts if text], np.int64
    )
    buffer = b"".join(text + b" " for text in normalized_texts if text)
    offsets = np.concatenate(
        [[0], np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord(" ")) + 1]
    )

    widths = np.minimum(word_counts, settings.shingle_words)
    shingle_counts = word_counts - widths + 1
    shingle_starts = concat_ranges(np.cumsum(word_counts) - word_counts, shingle_counts)
    spans = zip(
        offsets[shingle_starts].tolist(),
        (offsets[shingle_starts + np.repeat(widths, shingle_counts)] - 1).tolist(),
    )
    seed = settings.seed
    hashes = np.array(
        [xxh64_intdigest(buffer[start:end], seed) for start, end in spans], "<u8"
    )

    result = np.zeros(len(texts), "<i8")
    if len(hashes):
        majority_bits = (
            2 * _bit_counts(hashes, np.cumsum(shingle_counts) - shingle_counts)
            > shingle_counts[:, None]
        )
        result[[bool(text) for text in normalized_texts]] = np.packbits(
            majority_bits, bitorder="little"
        ).view("<i8")
    return pa.array(result)


def _bit_counts(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Count how often each bit is set in each segment of ``hashes`` delimited by ``starts``.

    Each 64-bit sum packs eight one-byte counters, so at most 255 hashes are summed at a time to avoid overflow.
    """
    chunk_starts = np.union1d(starts, np.arange(0, len(hashes), 255))
    low_bit_mask = np.uint64(0x0101010101010101)
    packed_sums = [
        np.add.reduceat((hashes >> np.uint64(bit)) & low_bit_mask, chunk_starts)
        for bit in range(8)
    ]
    counts = np.stack([total.view(np.uint8) for total in packed_sums], axis=1).reshape(
        -1, BITS
    )
    return np.add.reduceat(
        counts, np.searchsorted(chunk_starts, starts), dtype=np.int64
    )


def _bucket_masks(count: int, max_distance: int) -> list[int]:
    """Return one bitmask per block combination, wide enough for at most about 64 unrelated fingerprints per bucket."""
    target_bits = min((count // 64).bit_length(), BITS // 2)
    num_blocks = max(max_distance + 2, -(-BITS * max_distance // (BITS - target_bits)))
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(combination)
        for combination in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _link_candidate_groups(
    batches: Batches, settings: SimHashSettings
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "meeting"):
        group_ids = np.cumsum(run_starts(batch["meeting"].to_numpy()))
        has_candidates = np.bincount(group_ids)[group_ids] > 1
        fingerprints, sides = (
            batch[name].to_numpy()[has_candidates] for name in ("fingerprint", "side")
        )
        pairs = list(
            _close_pairs(fingerprints, group_ids[has_candidates], sides, settings)
        )
        if pairs:
            ids, roots = to_star_links(*np.concatenate(pairs, axis=1))
            yield pa.record_batch({"id": ids, "root": roots})


def _close_pairs(
    fingerprints: np.ndarray,
    group_ids: np.ndarray,
    sides: np.ndarray,
    settings: SimHashSettings,
) -> Iterator[np.ndarray]:
    """Scan each candidate group by distance to the first pivot, prune pairs using all pivots and verify the rest."""
    max_distance = settings.max_distance
    distances = pivot_distances(fingerprints, settings)
    sort_keys = group_ids * 2 * BITS + distances[:, 0]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    distances = distances[order]
    fingerprints = fingerprints[order]
    sides = sides[order]
    rows = np.arange(len(sort_keys))
    window_sizes = (
        np.searchsorted(sort_keys, sort_keys + max_distance, side="right") - rows
    )
    for offset in range(1, window_sizes.max(initial=0)):
        rows = rows[window_sizes[rows] > offset]
        eligible = rows[sides[rows] == -sides[rows + offset]]
        candidates = eligible[
            np.abs(distances[eligible] - distances[eligible + offset]).max(axis=1)
            <= max_distance
        ]
        pairs = np.stack([fingerprints[candidates], fingerprints[candidates + offset]])
        yield pairs[
            :, np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
        ]

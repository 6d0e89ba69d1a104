"""Exact inner-product search over integer vectors, with R-trees packed by Sort-Tile-Recursive.

Points are hash-partitioned by id into shards of bounded size, so frequent labels and duplicate vectors cannot cause
skew. Each shard becomes one tree, stored as one row. Each tree is searched with blocks of queries, and the top hits
from all trees are then merged.

Within a minimum bounding box, each coordinate's product with the query lies in an interval, and the sum of those
intervals bounds every score in the box. The label is an extra box coordinate and the primary sort key.
Based on Leutenegger, Lopez and Edgington, "STR: A Simple and Efficient Algorithm for R-Tree Packing", 1997.
"""

import heapq
from dataclasses import dataclass
from math import ceil, exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from sessionlens.plans.ordered import top_per_group
from sessionlens.plans.reuse import materialize

LOWEST, HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class PackingSettings:
    """Points per shard and leaf, children per node, and queries per block and queue. These do not affect results."""

    shard_points: int = 16_384
    leaf_points: int = 256
    fanout: int = 8
    block_queries: int = 16_384
    queue_queries: int = 512

    def __post_init__(self) -> None:
        if (
            min(
                self.shard_points,
                self.leaf_points,
                self.fanout - 1,
                self.block_queries,
                self.queue_queries,
            )
            < 1
        ):
            raise ValueError(
                "The fanout must be at least 2, and the other sizes positive."
            )


def tile_order(coordinates: np.ndarray, capacity: int) -> np.ndarray:
    """Return row indices ordered so that each group of ``capacity`` consecutive rows forms a compact tile.

    Rows are sorted along one axis and split into slabs, then each slab is split likewise along the next. In high
    dimensions only a few axes can be split, so those with the highest standard deviation come first.
    """
    order = np.arange(len(coordinates))
    tiles_per_slab = ceil(len(order) / capacity)
    slab_starts = np.zeros(len(order), np.int64)
    log_stddevs = np.log1p(coordinates.std(axis=0))
    axes = np.argsort(-log_stddevs, kind="stable")
    for i, axis in enumerate(axes):
        if tiles_per_slab <= 1:
            break
        order = order[np.lexsort((coordinates[order, axis], slab_starts))]
        tiles_per_slab = ceil(
            tiles_per_slab / _slab_count(log_stddevs[axes[i:]], tiles_per_slab)
        )
        slab_starts += (
            (np.arange(len(order)) - slab_starts)
            // (tiles_per_slab * capacity)
            * (tiles_per_slab * capacity)
        )
    return order


def _slab_count(log_stddevs: np.ndarray, num_tiles: int) -> int:
    """Return the number of slabs along the first axis that makes the tiles closest to cubes.

    Axes must be sorted by descending spread. For ``d`` axes of equal spread, this is the ``d``-th root of ``num_tiles``.
    """
    log_side = (
        (np.cumsum(log_stddevs) - log(num_tiles)) / np.arange(1, len(log_stddevs) + 1)
    ).max()
    return ceil(round(exp(log_stddevs[0] - log_side), 6))


def label_order(labels: np.ndarray, vectors: np.ndarray, capacity: int) -> np.ndarray:
    """Apply ``tile_order`` with one slab per label, so that few tiles mix labels."""
    by_label = np.argsort(labels, kind="stable")
    slabs = np.split(by_label, np.flatnonzero(np.diff(labels[by_label])) + 1)
    return np.concatenate([slab[tile_order(vectors[slab], capacity)] for slab in slabs])


class TopKHits:
    """Running top ``k`` hits for a batch of queries, ordered by score descending, then id ascending."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), LOWEST)
        self.ids = np.full((num_queries, k), HIGHEST)

    def offer(
        self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray, mask: np.ndarray
    ) -> None:
        """Merge the candidates selected by ``mask`` into the top k. ``scores`` is a query-by-id matrix."""
        kth_score = self.scores[queries, -1:]
        kth_id = self.ids[queries, -1:]
        rows, columns = np.nonzero(
            mask & ((scores > kth_score) | (scores == kth_score) & (ids < kth_id))
        )
        updated_queries = queries[np.unique(rows)]
        k = self.scores.shape[1]
        query_indices = np.concatenate([np.repeat(updated_queries, k), queries[rows]])
        scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[rows, columns]]
        )
        ids = np.concatenate([self.ids[updated_queries].ravel(), ids[columns]])
        order = np.lexsort((ids, ~scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )


class RTree:
    """R-tree over points already sorted by ``label_order``. Level 0 holds the leaves and the last level the root."""

    def __init__(
        self,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
        packing: PackingSettings,
    ):
        self.ids = ids
        self.labels = labels
        self.vectors = vectors
        self.packing = packing
        self.boxes: list[tuple[np.ndarray, np.ndarray]] = []
        self.scored_pairs = 0
        lows = highs = np.column_stack([labels, vectors])
        while len(self.boxes) < 2 or len(lows) > 1:
            offsets = np.arange(
                0, len(lows), packing.fanout if self.boxes else packing.leaf_points
            )
            lows = np.minimum.reduceat(lows, offsets)
            highs = np.maximum.reduceat(highs, offsets)
            self.boxes.append((lows, highs))

    def search(
        self,
        vectors: np.ndarray,
        labels: np.ndarray,
        score_ranges: np.ndarray,
        k: int,
        same_label: bool,
    ) -> TopKHits:
        """Return each query's top ``k`` points within its score range.

        Only points with the query's label match if ``same_label`` is true, and only those with other labels if not.

        The queries share one best-first queue, so a leaf is scored for all of them in one matrix product. A box is
        pruned for a query if its score bounds fall outside the range or strictly below the k-th score; a box that
        ties that score may still contain a lower id.
        """
        # Doubles multiply much faster than integers, and are exact as long as no sum exceeds 2**53.
        max_abs_coord = max(
            int(np.abs(corner[0, 1:]).max(initial=0)) for corner in self.boxes[-1]
        )
        dtype = (
            np.float64
            if int(np.abs(vectors).sum(axis=1).max()) * max_abs_coord < 2**53
            else np.int64
        )
        vectors = vectors.astype(dtype)
        signed_parts = np.hstack([vectors.clip(min=0), vectors.clip(max=0)])
        top_hits = TopKHits(len(vectors), k)
        queue = [
            (
                0,
                len(self.boxes) - 1,
                0,
                np.arange(len(vectors)),
                np.full(len(vectors), HIGHEST),
            )
        ]
        while queue:
            _, level, box, queries, upper_bounds = heapq.heappop(queue)
            queries = queries[upper_bounds >= top_hits.scores[queries, -1]]
            if not len(queries):
                continue
            label = labels[queries, None]
            low = score_ranges[queries, :1]
            high = score_ranges[queries, 1:]
            if level == 0:
                leaf = slice(
                    box * self.packing.leaf_points, (box + 1) * self.packing.leaf_points
                )
                scores = (vectors[queries] @ self.vectors[leaf].T.astype(dtype)).astype(
                    np.int64
                )
                mask = (
                    ((self.labels[leaf] == label) == same_label)
                    & (scores >= low)
                    & (scores <= high)
                )
                top_hits.offer(queries, scores, self.ids[leaf], mask)
                self.scored_pairs += scores.size
                continue
            first_child = box * self.packing.fanout
            lows, highs = (
                corner[first_child : first_child + self.packing.fanout]
                for corner in self.boxes[level - 1]
            )
            min_scores, max_scores = (
                (
                    signed_parts[queries]
                    @ np.hstack([pos_corner[:, 1:], neg_corner[:, 1:]]).T.astype(dtype)
                ).astype(np.int64)
                for pos_corner, neg_corner in ((lows, highs), (highs, lows))
            )
            upper_bounds = np.minimum(max_scores, high)
            if same_label:
                is_candidate = (lows[:, 0] <= label) & (label <= highs[:, 0])
            else:
                is_candidate = (lows[:, 0] != label) | (label != highs[:, 0])
            is_candidate &= upper_bounds >= np.maximum(min_scores, low)
            for child in np.flatnonzero(is_candidate.any(axis=0)).tolist():
                child_queries = queries[is_candidate[:, child]]
                child_bounds = upper_bounds[is_candidate[:, child], child]
                heapq.heappush(
                    queue,
                    (
                        -int(child_bounds.max()),
                        level - 1,
                        first_child + child,
                        child_queries,
                        child_bounds,
                    ),
                )
        return top_hits


class Index:
    """Sharded R-tree index of ``count`` points, each with a unique ``id``, a ``label`` and an integer ``vector``.

    No value may be null, and each vector's dimension times its largest squared component must be below 2**63. Only
    vectors of the same dimension are compared.
    """

    def __init__(
        self,
        points: DataFrame,
        count: int,
        packing: PackingSettings = PackingSettings(),
    ):
        def pack_shard(table: pa.Table) -> pa.Table:
            labels = table["label"].to_numpy()
            vectors = _to_matrix(table)
            order = label_order(labels, vectors, packing.leaf_points)
            arrays = {
                "ids": table["id"].to_numpy(),
                "labels": labels,
                "vectors": vectors,
            }
            packed = {
                name: [values[order].tobytes()] for name, values in arrays.items()
            }
            return pa.table(
                {
                    "shard": table["shard"][:1],
                    "dimensions": table["dimensions"][:1],
                    **packed,
                }
            )

        self.packing = packing
        self.shards = 1 + count // packing.shard_points
        self.trees = materialize(
            _cast_points(
                points,
                col("id").cast("bigint").alias("id"),
                _hash_partition_id("id", self.shards).alias("shard"),
            )
            .groupBy("shard", "dimensions")
            .applyInArrow(
                pack_shard,
                "shard bigint, dimensions int, ids binary, labels binary, vectors binary",
            )
        )

    def search(
        self, queries: DataFrame, count: int, k: int, same_label: bool
    ) -> DataFrame:
        """Return the top ``k`` points for each of ``count`` queries: ``query``, 1-based ``rank``, ``id`` and ``score``.

        A query has a unique key ``query`` of any type, a ``label``, a ``vector``, and inclusive score bounds ``low``
        and ``high``. It matches points with its own label if ``same_label`` is true, and with any other label if
        not. Hits are ranked by score descending, with ties broken by lowest id.
        """
        packing = self.packing
        num_blocks = 1 + count // self.packing.block_queries

        def search_shard(tree_table: pa.Table, query_table: pa.Table) -> pa.Table:
            scores, ids = np.full((2, len(query_table), k), LOWEST)
            if len(tree_table) and len(query_table):
                tree = _deserialize_tree(tree_table.to_pylist()[0], packing)
                labels = query_table["label"].to_numpy()
                vectors = _to_matrix(query_table)
                score_ranges = np.column_stack(
                    [query_table["low"].to_numpy(), query_table["high"].to_numpy()]
                )
                # Batch nearby queries into one queue, since they visit the same boxes first.
                order = label_order(labels, vectors, packing.queue_queries)
                for batch in np.split(
                    order,
                    range(packing.queue_queries, len(order), packing.queue_queries),
                ):
                    top_hits = tree.search(
                        vectors[batch],
                        labels[batch],
                        score_ranges[batch],
                        k,
                        same_label,
                    )
                    scores[batch], ids[batch] = top_hits.scores, top_hits.ids
            hit_idx = np.nonzero(scores > LOWEST)
            return pa.table(
                {
                    "query": query_table["query"].take(hit_idx[0]),
                    "id": ids[hit_idx],
                    "score": scores[hit_idx],
                }
            )

        group_keys = ["shard", "block", "dimensions"]
        range_columns = [
            col(name).cast("bigint").alias(name) for name in ("low", "high")
        ]
        query_blocks_df = _cast_points(
            queries,
            "query",
            *range_columns,
            _hash_partition_id("query", num_blocks).alias("block"),
        )
        hits_df = (
            self.trees.withColumn("block", _explode_partition_ids(num_blocks))
            .groupBy(*group_keys)
            .cogroup(
                query_blocks_df.filter("low <= high")
                .withColumn("shard", _explode_partition_ids(self.shards))
                .groupBy(*group_keys)
            )
            .applyInArrow(
                search_shard,
                f"query {queries.schema['query'].dataType.simpleString()}, id bigint, score bigint",
            )
        )
        return top_per_group(hits_df, ["query"], [desc("score"), "id"], k, "rank")


def _cast_points(df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    label = col("label").cast("bigint")
    vector = col("vector").cast("array<int>")
    return df.select(
        *extra_columns,
        label.alias("label"),
        vector.alias("vector"),
        size(vector).alias("dimensions"),
    )


def _hash_partition_id(key: str, parts: int) -> Column:
    return pmod(xxhash64(key), lit(parts))


def _explode_partition_ids(parts: int) -> Column:
    return explode(sequence(lit(0), lit(parts - 1).cast("bigint")))


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(table), table["dimensions"][0].as_py())


def _deserialize_tree(row: dict, packing: PackingSettings) -> RTree:
    ids, labels = (np.frombuffer(row[name], np.int64) for name in ("ids", "labels"))
    return RTree(
        ids,
        labels,
        np.frombuffer(row["vectors"], np.int32).reshape(len(ids), row["dimensions"]),
        packing,
    )

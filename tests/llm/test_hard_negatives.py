import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from sessionlens.llm import queries
from sessionlens.llm.hard_negatives import MiningSettings, mine_hard_negatives
from sessionlens.llm.rtree import (
    HIGHEST,
    LOWEST,
    PackingSettings,
    RTree,
    label_order,
    tile_order,
)
from sessionlens.llm.tables import read_corpus
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_df, with_conflicting_columns

EMBEDDING_SCHEMA = {
    "vec_id": "int64",
    "embedding": pa.list_(pa.float64()),
    "label": "int32",
}
TINY_PACKING = PackingSettings(
    shard_points=70, leaf_points=3, fanout=2, block_queries=40, queue_queries=4
)


def reference_triples(rows: list[tuple], anchor_every: int) -> list[tuple]:
    points = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    }
    triples = []
    for anchor, (vector, label) in points.items():
        if anchor % anchor_every:
            continue
        candidates = {
            vec_id: other
            for vec_id, (other, _) in points.items()
            if vec_id != anchor and len(other) == len(vector)
        }
        scores = {
            vec_id: sum(a * b for a, b in zip(vector, other))
            for vec_id, other in candidates.items()
        }
        ranked_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive in [vec_id for vec_id in ranked_ids if points[vec_id][1] == label][
            :5
        ]:
            positive_score = scores[positive]
            hard_negatives = [
                vec_id
                for vec_id in ranked_ids
                if points[vec_id][1] != label
                and 50 * positive_score <= 100 * scores[vec_id] <= 95 * positive_score
            ]
            triples += [
                (anchor, positive, rank, negative, positive_score, scores[negative])
                for rank, negative in enumerate(hard_negatives[:3], 1)
            ]
    return triples


def build_rtree(
    labels: np.ndarray, vectors: np.ndarray, packing: PackingSettings
) -> RTree:
    order = label_order(labels, vectors, packing.leaf_points)
    return RTree(order, labels[order], vectors[order], packing)


def test_grid_is_packed_into_square_tiles():
    grid = np.random.default_rng(1).permutation(
        [(x, y) for x in range(16) for y in range(16)]
    )
    tiles = grid[tile_order(grid, 16)].reshape(16, 16, 2)
    assert (np.ptp(tiles, axis=1) == 3).all()


@settings(deadline=None, max_examples=150)
@given(
    st.integers(0, 2**32),
    st.integers(1, 60),
    st.integers(0, 4),
    st.sampled_from([1, 3, 2**29]),
    st.booleans(),
)
def test_rtree_search_matches_linear_scan(seed, size, dimensions, extent, same_label):
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 3, size)
    vectors = rng.integers(-extent, extent + 1, (size, dimensions), np.int32)
    score_ranges = np.sort(rng.integers(-2 * extent**2, 2 * extent**2, (size, 2)))

    top_k = build_rtree(labels, vectors, TINY_PACKING).search(
        vectors, labels, score_ranges, 3, same_label
    )

    for query, scores in enumerate((vectors.astype(np.int64) @ vectors.T).tolist()):
        min_score, max_score = score_ranges[query]
        eligible_ids = (
            i for i in range(size) if (labels[i] == labels[query]) == same_label
        )
        in_range_ids = [i for i in eligible_ids if min_score <= scores[i] <= max_score]
        expected = sorted(in_range_ids, key=lambda i: (-scores[i], i))[:3]
        assert top_k.ids[query][top_k.scores[query] > LOWEST].tolist() == expected


@pytest.mark.parametrize(
    "window",
    [(LOWEST, HIGHEST), (100_000, 150_000)],
    ids=["by the k-th score", "by the window"],
)
def test_prunes_most_bounding_boxes_in_low_dimensions(window):
    vectors = np.random.default_rng(2).integers(-1000, 1000, (20_000, 2), np.int32)
    tree = build_rtree(
        np.zeros(len(vectors), np.int64), vectors, PackingSettings(leaf_points=16)
    )
    tree.search(
        np.array([[300, 200]]), np.array([1]), np.array([window]), 3, same_label=False
    )
    assert 0 < tree.scored_pairs < len(vectors) / 10


def test_prunes_most_bounding_boxes_with_low_intrinsic_dimensionality():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-20, 21, (20_000, 64), np.int32)
    vectors[:, [40, 57]] = rng.integers(-1000, 1000, (len(vectors), 2))
    tree = build_rtree(
        np.zeros(len(vectors), np.int64), vectors, PackingSettings(leaf_points=16)
    )

    top_k = tree.search(
        vectors[:1], np.array([1]), np.array([(LOWEST, HIGHEST)]), 3, same_label=False
    )

    assert (
        top_k.ids[0].tolist()
        == np.argsort(-(vectors @ vectors[0]), kind="stable")[:3].tolist()
    )
    assert 0 < tree.scored_pairs < len(vectors) / 10


@pytest.mark.parametrize(
    "packing",
    [PackingSettings(), TINY_PACKING],
    ids=["one tree", "many trees and blocks"],
)
def test_triples_match_brute_force_with_ties_and_duplicate_vectors(spark, packing):
    rng = random.Random(3)
    vectors = [
        [rng.randint(-3, 3) / 200 for _ in range(4)] if i % 3 else [0.01] * 4
        for i in range(200)
    ]
    rows = [
        (i - 50, vector, rng.choice([0, 0, 1, 2, -7]))
        for i, vector in enumerate(vectors)
    ]

    triples_df = mine_hard_negatives(
        make_df(spark, EMBEDDING_SCHEMA, rows), col("vec_id") % 5 == 0, packing=packing
    )

    assert_rows_equal(triples_df, expected := reference_triples(rows, 5))
    assert len(expected) > 400


def test_skips_invalid_rows_and_compares_only_same_dimension_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0], 1),
        (1, [1.0, 0.5], 1),
        (2, [0.5, 9.0], 2),
        (3, [0.95, 0.0], 2),
        (4, [0.96, 0.0], 2),
    ]
    valid_rows += [
        (5, [], 1),
        (6, [], 1),
        (7, [], 2),
        (8, [0.7], 2),
        (9, [-1.0, 0.0], 1),
    ]
    valid_rows += [
        (10, [4e6, 1.0, 1.0], 1),
        (11, [4e6, 1.0, 0.01], 1),
        (12, [3e6, 0.01, 0.01], 2),
    ]
    invalid_vectors = [None, [0.7, None], [0.7, math.nan], [math.inf, 0.0], [1e30, 0.0]]
    invalid_rows = [(20 + i, vector, 2) for i, vector in enumerate(invalid_vectors)] + [
        (None, [0.7, 0.0], 2),
        (30, [0.7, 0.0]),
    ]
    rows = [
        *valid_rows,
        *invalid_rows,
        valid_rows[0],
        valid_rows[2],
        (2, [0.8, 0.0], 3),
    ]
    embeddings_df = with_conflicting_columns(
        make_df(spark, EMBEDDING_SCHEMA, rows),
        "id",
        "vector",
        "query",
        "score",
        "shard",
        "point",
    )

    assert_rows_equal(
        mine_hard_negatives(embeddings_df, lit(True)), reference_triples(valid_rows, 1)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)], [(0, [1.0], 1), (1, [1.0], 1)]])
def test_too_few_rows_return_no_triples(spark, rows):
    assert (
        mine_hard_negatives(make_df(spark, EMBEDDING_SCHEMA, rows), lit(True)).collect()
        == []
    )


def test_search_has_full_recall_on_sample_embeddings(spark, medium_dir):
    embeddings_df = read_corpus(spark, medium_dir, "embeddings")
    assert_rows_equal(
        queries.mine_anchor_triplets(embeddings_df),
        reference_triples(embeddings_df.collect(), queries.ANCHOR_EVERY),
    )


def test_rejects_inverted_score_range():
    with pytest.raises(ValueError):
        MiningSettings(low_percent=96)

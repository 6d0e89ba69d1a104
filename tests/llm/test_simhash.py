import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from sessionlens.llm.components import connected_component_roots
from sessionlens.llm.simhash import (
    SimHashSettings,
    find_near_duplicate_links,
    drop_near_duplicates,
    near_duplicate_groups,
    pivot_distances,
)
from tests.llm.corpus import (
    make_documents_df,
    get_executed_plan,
    make_df,
    make_documents_from_texts,
    prose,
    with_conflicting_columns,
    words,
)
from tests.plans import count_shuffled_rows


def plain_fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = (
        [
            b" ".join(tokens[start : start + 4])
            for start in range(max(len(tokens) - 3, 1))
        ]
        if tokens
        else []
    )
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_component_ids(vertices, edges) -> dict:
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {vertex: min(component) for vertex, component in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_groups_match_brute_force_comparison(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "Two  words",
        "É Ü x\x1cy",
        "é ü x\x1cy",
        prose(0, 70_000),
    ]
    for seed in range(12):
        tokens = words(seed, 300)
        for edit_index in range(8):
            tokens[edit_index * 30] = "changed"
            texts.append(" ".join(tokens))
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    expected = reference_component_ids(fingerprints, similar_pairs)

    actual = near_duplicate_groups(
        make_documents_from_texts(spark, texts).repartition(3)
    ).collect()

    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == fingerprints
    assert {row.doc_id: row.component_id for row in actual} == expected
    assert len(set(expected.values())) < len(set(fingerprints.values())) - 20


@pytest.mark.parametrize(
    ("tuning", "corpus_size"),
    [
        (SimHashSettings(tile_size=16), 900),
        (SimHashSettings(pivots=3), 10**11),
        (SimHashSettings(max_distance=2), 900),
    ],
    ids=["crowded buckets", "wide keys of a huge corpus", "two bits"],
)
def test_links_produce_same_components_as_brute_force(
    spark, like_a_cluster, tuning, corpus_size
):
    rng, fingerprints = random.Random(1), set()
    for num_mutations in (300, 100, *[5] * 100):
        variants = [rng.getrandbits(64)]
        for _ in range(num_mutations):
            flipped_bits = rng.sample(range(64), rng.randint(1, 6))
            variants.append(
                rng.choice(variants) ^ sum(1 << bit for bit in flipped_bits)
            )
        fingerprints |= {variant - 2**63 for variant in variants}
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= tuning.max_distance
    ]

    links_df = find_near_duplicate_links(
        make_df(
            spark,
            {"fingerprint": "int64"},
            [(fingerprint,) for fingerprint in fingerprints],
        ),
        corpus_size,
        tuning,
    )

    assert reference_component_ids(
        fingerprints, links_df.collect()
    ) == reference_component_ids(fingerprints, similar_pairs)


def test_pivot_distances_give_lower_bound_and_prune_unrelated_pairs():
    left, right = np.random.default_rng(7).integers(
        2**64, size=(2, 20_000), dtype=np.uint64
    )
    lower_bounds = np.abs(
        pivot_distances(left, SimHashSettings())
        - pivot_distances(right, SimHashSettings())
    ).max(axis=1)
    assert (lower_bounds <= np.bitwise_count(left ^ right)).all()
    assert (lower_bounds > 4).all()


def test_connected_components_of_long_chain_and_star_graph(spark, like_a_cluster):
    chain = random.Random(2).sample(range(1000, 9000), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    edges += [
        (max(vertex, 500), min(vertex, 500))
        for vertex in range(400, 600)
        if vertex != 500
    ]
    expected = reference_component_ids(
        {vertex for edge in edges for vertex in edge}, edges
    )

    actual = connected_component_roots(
        make_df(spark, {"id": "int64", "root": "int64"}, edges)
    ).collect()

    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (5, prose(1)),
        (5, prose(1)),
        (3, prose(1).upper()),
        (None, prose(1)),
        (None, prose(2)),
        (None, prose(2)),
    ]
    rows += [(7, prose(3)), (7, prose(3)), (7, prose(4)), (8, None), (9, "")]
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, rows), "copy", "first"
    )

    deduplicated_df = drop_near_duplicates(corpus_df)

    assert deduplicated_df.columns == corpus_df.columns
    expected = [
        (3, prose(1).upper()),
        (None, prose(2)),
        (7, prose(3)),
        (7, prose(4)),
        (8, None),
    ]
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)
    group_sizes = Counter(
        row.component_id for row in near_duplicate_groups(corpus_df).collect()
    )
    assert group_sizes == {3: 4, None: 2, 7: 3, 8: 2}


def test_drop_near_duplicates_shuffles_only_join_inputs(spark, like_a_cluster):
    deduplicated_df = drop_near_duplicates(
        make_documents_from_texts(spark, [prose(1), prose(1), prose(2)])
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2]
    assert (
        get_executed_plan(deduplicated_df)
        .split("== Initial Plan ==")[0]
        .count("Exchange hashpartitioning")
        == 2
    )


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_unique_documents_are_not_shuffled(spark, like_a_cluster):
    deduplicated_df = drop_near_duplicates(
        make_documents_from_texts(
            spark, [prose(seed % 2000, 20) for seed in range(2030)]
        )
    )
    assert (
        deduplicated_df.count() == 2000 and count_shuffled_rows(deduplicated_df) < 100
    )

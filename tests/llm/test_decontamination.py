import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionlens.llm import decontamination
from sessionlens.llm.decontamination import (
    Tiling,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
    greedy_tiles,
)
from sessionlens.llm.sequences import hash_words
from sessionlens.plans.reuse import materialize
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    make_documents_from_texts,
    prose,
    with_conflicting_columns,
    words,
)

ITEM_SCHEMA = {"item_id": "int64", "text": "string"}


def reference_tiles(
    item: list[str], document: list[str], min_match: int
) -> list[tuple[int, int, int]]:
    item, document, tiles = list(item), list(document), []

    def get_match_length(item_start: int, doc_start: int) -> int:
        pairs = [*zip(item[item_start:], document[doc_start:]), (None, None)]
        return next(
            offset
            for offset, (item_token, doc_token) in enumerate(pairs)
            if item_token is None or item_token != doc_token
        )

    while True:
        matches = [
            (i, j, get_match_length(i, j))
            for i in range(len(item))
            for j in range(len(document))
        ]
        item_start, doc_start, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_match:
            return tiles
        item[item_start : item_start + length] = document[
            doc_start : doc_start + length
        ] = [None] * length
        tiles.append((item_start, doc_start, length))


def reference_overlaps(
    texts: list[list[str]], items: list[list[str]], tiling: Tiling
) -> dict[tuple[int, int], list]:
    """Return the tiles of each overlapping (document, item) pair, computed by brute force."""
    ngram_counts = Counter(
        item[start : start + 4]
        for item in set(map(tuple, items))
        for start in range(len(item) - 3)
    )
    overlaps = {}
    for item_id, item in enumerate(items):
        boilerplate_starts = (
            start
            for start in range(len(item) - 3)
            if ngram_counts[tuple(item[start : start + 4])] > tiling.common_seed_count
        )
        content_positions = set(range(len(item))) - {
            start + offset for start in boilerplate_starts for offset in range(4)
        }
        for doc_id, text in enumerate(texts):
            tiles = reference_tiles(item, text, 4)
            covered_counts = [
                len(content_positions & set(range(start, start + length)))
                for start, _, length in tiles
            ]
            if len(content_positions) < min(len(item), 8):
                is_overlap = any(length == len(item) for *_, length in tiles)
            else:
                is_overlap = (
                    sum(covered_counts) / len(content_positions) >= 0.6
                    or max(covered_counts, default=0) >= tiling.min_quote
                )
            if is_overlap:
                overlaps[doc_id, item_id] = tiles
    return overlaps


@settings(deadline=None, max_examples=300)
@given(st.text("abc", max_size=25), st.text("abc", max_size=40), st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, document, min_match):
    item_hashes, doc_hashes = np.split(
        hash_words([" ".join(item + document).encode()]).values, [len(item)]
    )
    assert greedy_tiles(item_hashes, doc_hashes, min_match) == reference_tiles(
        item, document, min_match
    )


@pytest.mark.parametrize(
    ("common_seed_count", "filter_bits"), [(100, 1 << 20), (2, 64), (1, 64)]
)
def test_overlaps_match_brute_force(spark, monkeypatch, common_seed_count, filter_bits):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(8)
    items = [rng.choices("abcd", k=rng.randint(1, 14)) for _ in range(25)]
    texts = [rng.choices("abcd", k=rng.randint(1, 40)) for _ in range(75)]
    expected = reference_overlaps(
        texts, items, Tiling(common_seed_count=common_seed_count)
    )

    benchmark_df = make_df(
        spark,
        ITEM_SCHEMA,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
    )
    corpus_df = make_documents_from_texts(spark, [" ".join(text) for text in texts])
    overlaps = find_overlaps(
        corpus_df, benchmark_df, Tiling(common_seed_count=common_seed_count)
    ).collect()

    assert {
        (row.doc_id, row.item_id): list(map(tuple, row.tiles)) for row in overlaps
    } == expected
    assert len(expected) > 10


def test_flags_reordered_and_reformatted_items_but_not_short_quotes(spark):
    item = words(1, 40)
    chunks = [" ".join(item[start : start + 8]) for start in range(0, 40, 8)]
    texts = [
        f"{prose(2, 100_000)} {' '.join(item)}",
        f" {prose(3, 9)} ".join(reversed(chunks)),
        "“" + "”, “".join(chunks[:4]).upper() + "”",
        f"{chunks[0]} {prose(4)} " * 10,
        prose(5),
    ]

    flags_df = flag_contaminated(
        make_documents_from_texts(spark, texts),
        make_df(spark, ITEM_SCHEMA, [(9, " ".join(item))]),
    )

    expected = [
        (True, 9, 1.0),
        (True, 9, 1.0),
        (True, 9, 0.8),
        (False, None, 0.0),
        (False, None, 0.0),
    ]
    assert [row[1:] for row in flags_df.orderBy("doc_id").collect()] == expected


def test_flags_long_quotes_except_boilerplate(spark):
    item, shared_prefix = words(1, 59), words(2, 15)
    questions = [[*shared_prefix, *words(seed, 45)] for seed in range(10, 30)]
    # Duplicate copies of an item must not cause it to be classified as boilerplate.
    benchmark_df = make_df(
        spark, ITEM_SCHEMA, list(enumerate(map(" ".join, [*[item] * 20, *questions])))
    )
    quotes = [
        item[10:45],
        item[-13:],
        item[-12:],
        shared_prefix,
        questions[0][:27],
        questions[0][:28],
    ]
    corpus_df = make_documents_from_texts(
        spark, [f"{prose(3)} {' '.join(quote)} {prose(4)}" for quote in quotes]
    )

    flags_df = (
        flag_contaminated(corpus_df, benchmark_df)
        .filter("contaminated")
        .orderBy("doc_id")
    )

    assert flags_df.drop("contaminated").collect() == [
        (0, 0, 35 / 59),
        (1, 0, 13 / 59),
        (5, 20, 13 / 45),
    ]


def test_quote_overlaps_match_brute_force(spark):
    rng = random.Random(3)
    items, texts = ([rng.choices("abcd", k=30) for _ in range(20)] for _ in range(2))
    expected = set(
        reference_overlaps(texts, items, Tiling(common_seed_count=4, min_quote=6))
    )

    benchmark_df = make_df(spark, ITEM_SCHEMA, list(enumerate(map(" ".join, items))))
    corpus_df = make_documents_from_texts(spark, list(map(" ".join, texts)))
    overlaps = find_overlaps(
        corpus_df, benchmark_df, Tiling(common_seed_count=4, min_quote=6)
    ).collect()

    assert {(row.doc_id, row.item_id) for row in overlaps} == expected
    assert len(expected) > 10


@pytest.mark.parametrize(
    "own_tokens", [10, 2], ids=["with text of its own", "nearly all boilerplate"]
)
def test_shared_template_produces_no_false_positive_candidates(
    spark, monkeypatch, own_tokens
):
    template, materialized_dfs = prose(1, 20), []
    items = [f"{template} {prose(seed, own_tokens)}" for seed in range(100, 300)]
    texts = [
        f"{prose(seed)} {template} {prose(-seed - 1000)}" for seed in range(1000, 1200)
    ]
    texts += [
        f"{prose(2)} {items[7]} {prose(3)}",
        f"{prose(2)} {items[9].removeprefix(template)}",
    ]
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )

    overlaps = find_overlaps(
        make_documents_from_texts(spark, texts),
        make_df(spark, ITEM_SCHEMA, list(enumerate(items))),
    ).collect()

    assert (
        sorted(row[:3] for row in overlaps)
        == [(200, 7, 1.0), (201, 9, 1.0)][: 2 if own_tokens == 10 else 1]
    )
    assert sum(
        len(candidate["items"]) for candidate in materialized_dfs[-1].collect()
    ) == len(overlaps)


def test_rows_with_null_or_duplicate_ids_are_evaluated_independently(spark):
    leaked_text = prose(1, 20)
    benchmark_df = make_df(
        spark,
        ITEM_SCHEMA,
        [
            (None, leaked_text),
            (None, leaked_text),
            (1, None),
            (2, ""),
            (3, "too short"),
        ],
    )
    rows = [
        (1, "too short"),
        (1, "too short"),
        (None, None),
        (2, ""),
        (1, leaked_text),
        (None, leaked_text),
        (None, leaked_text),
    ]
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, rows), "item", "coverage", "tiles"
    )

    assert sorted(
        drop_contaminated(corpus_df, benchmark_df).collect(), key=str
    ) == sorted(corpus_df.collect()[:4], key=str)
    assert {row[:3] for row in find_overlaps(corpus_df, benchmark_df).collect()} == {
        (1, None, 1.0),
        (None, None, 1.0),
    }


def test_empty_inputs_return_no_overlaps(spark):
    assert (
        drop_contaminated(
            make_documents_from_texts(spark, [prose(1)]),
            make_df(spark, ITEM_SCHEMA, []),
        ).count()
        == 1
    )
    assert (
        flag_contaminated(
            make_documents_df(spark, []), make_df(spark, ITEM_SCHEMA, [(1, prose(1))])
        ).collect()
        == []
    )

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from sessionlens.llm.substrings import WinnowingSettings, remove_repeats
from tests.llm.corpus import (
    make_documents_df,
    get_executed_plan,
    make_documents_from_texts,
    prose,
    split,
    with_conflicting_columns,
)


def reference_deduplicate_substrings(
    texts: list[str | None], window_size: int
) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(split, texts):
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        removed_indices = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
        seen.update(windows)
    return deduplicated


@pytest.mark.parametrize(
    ("tuning", "vocabulary"),
    [
        (WinnowingSettings(), "ab"),
        (WinnowingSettings(7, 2), "abcd"),
        (WinnowingSettings(5, 4), "abcdefg"),
    ],
)
def test_remove_repeats_matches_brute_force_comparison(
    spark, like_a_cluster, tuning, vocabulary
):
    # With such a small vocabulary, most anchors are shared and their contexts diverge in every possible way.
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 70))) for _ in range(200)
    ]
    expected = reference_deduplicate_substrings(texts, tuning.min_words)

    actual = sorted(
        remove_repeats(
            make_documents_from_texts(spark, texts).repartition(5), tuning
        ).collect()
    )

    assert [split(row.text) for row in actual] == expected
    assert [row.n_words for row in actual] == [len(split(text)) for text in texts]
    assert [row.n_words - row.n_removed for row in actual] == [
        len(words) for words in expected
    ]
    assert 0 < sum(map(len, expected)) < 0.8 * sum(row.n_words for row in actual)


def test_keeps_first_occurrence_of_passage_and_shuffles_texts_once(
    spark, like_a_cluster
):
    passage = prose(0, 55)
    texts = [
        f" {prose(seed, 20)}\n{passage}\t{prose(-seed - 1000, 5)}"
        for seed in range(1, 60)
    ]
    texts += [
        prose(99, 60_000),
        f"new {prose(99, 60_000)}",
        "a " * 5000,
        "a " * 13,
        "a " * 12,
        "a " * 12,
    ]
    texts += [texts[5]] * 30
    result_df = remove_repeats(make_documents_from_texts(spark, texts))

    actual = sorted(result_df.collect())

    assert [split(row.text) for row in actual] == reference_deduplicate_substrings(
        texts, 13
    )
    assert actual[0].text == texts[0]
    assert actual[1].text == f" {prose(2, 20)}\n{prose(-1002, 5)}"
    assert [tuple(span) for span in actual[1].repeats] == [(20, 75)]
    final_plan = get_executed_plan(result_df).split("== Initial Plan ==")[0]
    assert len(re.findall(r"ReusedExchange \[doc_id#\d+L, text", final_plan)) == 2


def test_texts_read_from_parquet_are_shuffled_once(spark, tmp_path, like_a_cluster):
    input_dir = str(tmp_path / "texts")
    make_documents_from_texts(
        spark, [f"{prose(seed, 20)} {prose(0, 30)}" for seed in range(1, 9)]
    ).write.parquet(input_dir)
    result_df = remove_repeats(spark.read.parquet(input_dir))

    assert sum(row.n_removed for row in result_df.collect()) == 7 * 30
    final_plan = get_executed_plan(result_df).split("== Initial Plan ==")[0]
    assert len(re.findall(r"ReusedExchange \[doc_id#\d+L, text", final_plan)) == 2


def test_handles_null_and_duplicate_ids_and_null_texts(spark):
    text_a, text_b = prose(1, 20), prose(2, 20)
    rows = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (None, text_b),
        (3, None),
        (4, ""),
    ]

    actual = remove_repeats(
        with_conflicting_columns(make_documents_df(spark, rows), "seeds", "matches")
    ).collect()

    expected = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, ""),
        (2, text_b),
        (None, text_b),
        (3, None),
        (4, ""),
    ]
    assert Counter(row[:2] for row in actual) == Counter(expected)


def test_null_ids_do_not_cause_partition_skew(spark, like_a_cluster):
    text = prose(1, 20)
    corpus_df = spark.range(0, 120, 1, 4).select(
        expr("IF(id % 3 = 0, NULL, id) AS doc_id"), lit(text).alias("text")
    )

    actual = (
        remove_repeats(corpus_df).withColumn("task", spark_partition_id()).collect()
    )

    assert Counter(row.doc_id for row in actual if row.text == text) == {None: 40, 1: 1}
    assert max(Counter(row.task for row in actual if row.doc_id is None).values()) == 10


def test_empty_input_produces_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []

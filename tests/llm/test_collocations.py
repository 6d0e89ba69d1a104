import random
import re
from collections import Counter, defaultdict

import pytest

from sessionlens.llm import phrases as phrase_counting
from sessionlens.llm.collocations import mine_collocations, score_phrases
from sessionlens.llm.phrases import CountingSettings, PhraseCounts, count_phrases
from tests.comparing import assert_rows_equal
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.plans import count_shuffled_rows

TEXT_SCHEMA = {"text": "string", "lang": "string", "doc_id": "int64"}


def generate_text_rows(seed: int, num_rows: int) -> list[tuple]:
    rng = random.Random(seed)
    fragments = [
        "a",
        "B",
        "b",
        "É",
        "é",
        "x y",
        "new york",
        "New York City",
        "in\tthe  end",
        "a a a a a",
    ]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ". ",
        ",",
        "?!",
        "\n",
        "\r\n",
        "\v",
        "\f",
        ";",
        ":",
    ]
    texts = (
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(i % 70))
        for i in range(num_rows)
    )
    return [(text, rng.choice(["en", "en", "de", "", "und", None])) for text in texts]


def reference_counts(rows: list[tuple]) -> Counter:
    counts = Counter()
    for text, lang, *_ in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            phrases = (
                words[start : start + size]
                for size in range(1, 5)
                for start in range(len(words) - size + 1)
            )
            counts.update(
                ("und" if lang is None else lang, *phrase) for phrase in phrases
            )
    return counts


def reference_collocations(
    rows: list[tuple], min_count: int, top_k: int
) -> list[tuple]:
    counts = reference_counts(rows)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= min_count
    }
    by_language = defaultdict(list)
    for (lang, *words), count in candidates.items():
        phrase = " ".join(words)
        longer_keys = (
            key for key in candidates if key[0] == lang and len(key) > len(words) + 1
        )
        if any(
            f" {phrase} " in f" {' '.join(key[1:])} "
            and 100 * counts[key] >= 80 * count
            for key in longer_keys
        ):
            continue
        split_counts = [
            (counts[(lang, *words[:i])], counts[(lang, *words[i:])])
            for i in range(1, len(words))
        ]
        left_count, right_count = min(
            split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
        )
        total_words = sum(
            n for key, n in counts.items() if key[0] == lang and len(key) == 2
        )
        by_language[lang].append(
            (
                lang,
                phrase,
                count,
                left_count,
                right_count,
                total_words,
                2_000_000 * count // (left_count + right_count),
            )
        )
    ranked = (
        sorted(lang_rows, key=lambda row: (-row[6], -row[2], row[1].encode()))[:top_k]
        for lang_rows in by_language.values()
    )
    return [
        (*row, rank) for lang_rows in ranked for rank, row in enumerate(lang_rows, 1)
    ]


@pytest.mark.parametrize(
    "counting",
    [
        CountingSettings(5),
        CountingSettings(5, slots=3),
        CountingSettings(5, block_words=7, bucket_words=500, slots=64),
        CountingSettings(1),
    ],
    ids=["plain", "all fingerprints collide", "texts span many blocks", "every phrase"],
)
def test_phrase_counts_match_reference(spark, settings, counting):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rows = generate_text_rows(1, 100)
    expected = [
        (key[0], " ".join(key[1:]), len(key) - 1, count)
        for key, count in reference_counts(rows).items()
    ]

    counts = count_phrases(make_df(spark, TEXT_SCHEMA, rows).repartition(3), counting)

    assert_rows_equal(
        counts.frequent, [row for row in expected if row[3] >= counting.min_count]
    )
    assert sum(row.words for row in counts.totals.collect()) == sum(
        row[3] for row in expected if row[2] == 1
    )


def test_frequent_phrases_do_not_shuffle_one_row_per_block(spark, monkeypatch):
    shuffled_row_counts = []
    original_materialize = phrase_counting.materialize
    monkeypatch.setattr(
        phrase_counting,
        "materialize",
        lambda df: shuffled_row_counts.append(count_shuffled_rows(df))
        or original_materialize(df),
    )
    monkeypatch.setattr(phrase_counting, "_PHRASES_PER_SUM", 100)
    text = " ".join(f"w{i}" for i in range(1000))
    corpus_df = spark.range(0, 6, 1, 6).selectExpr(f"'{text}' AS text", "'en' AS lang")

    counts = count_phrases(corpus_df, CountingSettings(min_count=6))

    assert_rows_equal(
        counts.frequent.groupBy("length", "count").count(),
        [(size, 6, 1001 - size) for size in range(1, 5)],
    )
    assert shuffled_row_counts[0] < 200


def test_collocations_match_reference_on_edge_cases(spark):
    rows = [
        *generate_text_rows(2, 60),
        (None, "en"),
        ("", None),
        (" . ", "fr"),
        *[("p q. r s", "tie", 1)] * 9,
    ]
    rows.append(("la " * 200_000, "long"))
    corpus_df = with_conflicting_columns(
        make_df(spark, TEXT_SCHEMA, rows), "block", "words", "count", "phrase", "rank"
    )

    assert_rows_equal(
        mine_collocations(corpus_df, CountingSettings(min_count=8), top=25),
        reference_collocations(rows, 8, 25),
    )


def test_subphrase_is_pruned_at_eighty_percent_even_if_containing_phrase_is_pruned(
    spark,
):
    rows = [("a b c d", "en")] * 8 + [("a b", "en")] * 2 + [("c d", "en")] * 3
    collocations_df = mine_collocations(
        make_df(spark, TEXT_SCHEMA, rows), CountingSettings(min_count=8)
    )
    assert {row.phrase for row in collocations_df.collect()} == {"a b c d", "c d"}


def test_scores_stay_exact_beyond_64_bits(spark):
    count = 3 * 10**17 + 1
    left_count = 4 * 10**18
    right_count = 4 * 10**18 + 7
    rows = [
        ("en", "a b", 2, count),
        ("en", "a", 1, left_count),
        ("en", "b", 1, right_count),
    ]
    frequent_df = spark.createDataFrame(
        rows, "lang string, phrase string, length int, count bigint"
    )
    totals_df = spark.createDataFrame(
        [("en", left_count + right_count)], "lang string, words bigint"
    )
    assert score_phrases(
        PhraseCounts(frequent_df, totals_df)
    ).first().score == 2_000_000 * count // (left_count + right_count)


@pytest.mark.parametrize("rows", [[], [(None, None)], [("rare words only", "en")]])
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert mine_collocations(make_df(spark, TEXT_SCHEMA, rows)).collect() == []

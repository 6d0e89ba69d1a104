import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from sessionlens.llm import quality
from sessionlens.llm.linear import sigmoid
from sessionlens.llm.quality import (
    QualityModel,
    TrainingSettings,
    score_quality,
    platt_scaling,
    train,
)
from sessionlens.llm.sequences import MULTIPLIER, hash_words
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    make_documents_from_texts,
    prose,
    split,
    with_conflicting_columns,
    words,
)

LABEL_SCHEMA = {"doc_id": "int64", "quality": "int32"}


def generate_text(seed: int) -> str:
    # Every fourth text is a deliberately low-quality test example.
    low_quality_texts = [
        prose(seed).upper(),
        " | ".join(words(seed, 60)),
        f"{prose(seed, 50)} click here to buy cheap pills now",
    ]
    return prose(seed) if seed % 4 else low_quality_texts[seed % 3]


def make_labelled_documents(spark, seeds):
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(seed, int(seed % 4 > 0)) for seed in seeds]
    )
    return (
        make_documents_df(spark, [(seed, generate_text(seed)) for seed in seeds]),
        labels_df,
    )


def reference_counts(text: str | None) -> tuple:
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(*make_labelled_documents(spark, range(600)))


def test_counts_and_rules_match_reference(spark, model):
    rng = random.Random(11)
    fragments = [
        "a ",
        "b ",
        "a\n",
        "\n",
        " \n",
        "\r\n",
        "é😀 ",
        "#<",
        " ",
        "\x1c",
        "\x0b",
    ]
    texts = [None, "", prose(1, 9), prose(1, 10), prose(2, 100_000), "x " * 50]
    texts += [f"{prose(3, 5)} {prose(4, length)} {prose(3, 5)}" for length in (39, 40)]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(300)
    ]

    scored_df = score_quality(make_documents_from_texts(spark, texts), model).orderBy(
        "doc_id"
    )
    counts_df = scored_df.select(
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )

    assert [tuple(row) for row in counts_df.collect()] == [
        reference_counts(text) for text in texts
    ]
    assert scored_df.filter("base_failed AND kept").count() == 0


def test_classifies_held_out_texts_accurately(spark, model):
    scored_rows = score_quality(
        make_labelled_documents(spark, range(1000, 1400))[0], model
    ).collect()
    assert sum(row.kept == (row.doc_id % 4 > 0) for row in scored_rows) >= 392


def test_probability_is_independent_of_other_rows_in_batch(spark, model):
    single_row_df, batch_df = (
        score_quality(make_documents_from_texts(spark, [prose(1), *extra_texts]), model)
        for extra_texts in ([], ["###", None])
    )
    assert (
        single_row_df.first().probability
        == batch_df.filter("doc_id = 0").first().probability
    )


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(12)
    margins = rng.normal(0, 6, 20_000)
    is_good = rng.random(len(margins)) < sigmoid(0.3 * margins + 1)
    assert platt_scaling(margins, is_good) == pytest.approx([0.3, 1], abs=0.05)


def test_training_on_capped_sample_is_independent_of_order_and_partitioning(spark):
    settings = TrainingSettings(max_rows=100, max_characters=30_000, steps=20)
    documents_df, labels_df = make_labelled_documents(spark, range(299, -1, -1))
    models = [
        train(*make_labelled_documents(spark, range(300)), settings),
        train(documents_df.repartition(3), labels_df.repartition(2), settings),
    ]
    assert (
        np.array_equal(models[0].weights, models[1].weights)
        and models[0].weights[:-1].any()
    )


def test_trains_when_equal_length_texts_exceed_total_budget(spark):
    def make_fixed_length_documents(seeds):
        # Every fourth text is a deliberately low-quality test example.
        return make_documents_df(
            spark,
            [
                (
                    seed,
                    (prose(seed, 800) if seed % 4 else prose(seed, 800).upper())[:4096],
                )
                for seed in seeds
            ],
        )

    model = train(
        make_fixed_length_documents(range(4000)),
        make_labelled_documents(spark, range(4000))[1],
        TrainingSettings(steps=60),
    )

    assert all(
        row.kept == (row.doc_id % 4 > 0)
        for row in score_quality(
            make_fixed_length_documents(range(5000, 5200)), model
        ).collect()
    )


def test_sampling_has_no_length_bias_unless_single_text_exceeds_budget(spark):
    documents_df = make_documents_df(
        spark,
        [
            (0, prose(0, 30_000)),
            *(
                (doc_id, prose(doc_id, 400 if doc_id % 2 else 12))
                for doc_id in range(1, 400)
            ),
        ],
    )
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(400)]
    )
    settings = TrainingSettings(max_characters=120_000)

    is_long = quality._training_sample(documents_df, labels_df, settings)[
        "is_good"
    ].to_numpy()

    assert 45 <= is_long.sum() <= 51 and 0.35 < is_long.mean() < 0.65
    with pytest.raises(ValueError, match="max_characters"):
        train(documents_df.filter("doc_id = 0"), labels_df, settings)


def test_margin_sums_mean_weight_of_each_ngram_type():
    weights = np.random.default_rng(1).normal(size=2**17 + 1)
    texts = ["", "é", "one", "a b a b", prose(1), "😀 x\ny"]

    def compute_mean_weight(symbols: list[int], size: int) -> float:
        ngrams = [
            symbols[start : start + size] for start in range(len(symbols) - size + 1)
        ]
        hashes = (
            sum(
                symbol * int(MULTIPLIER) ** power
                for power, symbol in enumerate(ngram, 1)
            )
            for ngram in ngrams
        )
        return sum(weights[ngram_hash % 2**64 >> 47] for ngram_hash in hashes) / max(
            len(ngrams), 1
        )

    def compute_margin(text: str) -> float:
        token_hashes = [xxh3_64_intdigest(token.encode()) for token in split(text)]
        code_points = list(map(ord, text))
        return weights[-1] + sum(
            map(
                compute_mean_weight,
                [token_hashes, token_hashes, code_points, code_points],
                [1, 2, 1, 3],
            )
        )

    encoded = [text.encode() for text in texts]
    expected = sigmoid(np.array(list(map(compute_margin, texts))))
    assert QualityModel(weights).probabilities(
        encoded, hash_words(encoded)
    ) == pytest.approx(expected)


@pytest.mark.parametrize("labels", [[], [(1, 1), (1, 1), (None, 0), (2, None), (3, 0)]])
def test_falls_back_to_rules_when_a_label_class_is_missing(spark, labels):
    rows = [(1, prose(1)), (1, prose(1)), (None, prose(2)), (2, prose(3)), (3, None)]
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "n_words", "quality", "is_good"
    )
    model = train(corpus_df, make_df(spark, LABEL_SCHEMA, labels))

    assert [row.kept for row in score_quality(corpus_df, model).collect()] == [
        True,
        True,
        True,
        True,
        False,
    ]
    assert score_quality(make_documents_df(spark, []), model).collect() == []

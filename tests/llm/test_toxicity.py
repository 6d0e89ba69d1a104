import random

import numpy as np
import pytest

from sessionlens.llm.columns import bounded_sample
from sessionlens.llm.linear import SparseRows
from sessionlens.llm.sequences import Sequences
from sessionlens.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    estimate_prior,
    compute_risk_gradient,
    score_toxicity,
    train,
)
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    make_documents_from_texts,
    prose,
    with_conflicting_columns,
)

# Made-up words used as placeholders for toxic language.
INSULTS = ["grubnak", "snorfle", "blatherix", "quozzle", "ümpfling"]


def generate_text(seed: int) -> str:
    insults = random.Random(seed).choices(INSULTS, k=2) if seed % 5 == 0 else []
    return " ".join([prose(seed), *insults])


def generate_documents_df(spark, seeds):
    return make_documents_df(spark, [(seed, generate_text(seed)) for seed in seeds])


@pytest.fixture(scope="module")
def model(spark):
    # Only a third of the toxic documents are labelled positive; the rest appear only in the unlabelled set.
    return train(
        generate_documents_df(spark, range(0, 1500, 15)),
        generate_documents_df(spark, range(1500)),
        prior=0.2,
    )


def test_classifies_held_out_documents_without_negative_labels(spark, model):
    scored_rows = score_toxicity(
        generate_documents_df(spark, range(2000, 2500)), model
    ).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 5 == 0) for row in scored_rows)


def test_scores_full_text_ignoring_case_and_punctuation(spark, model):
    long_text = prose(1, 150_000)
    texts = [
        None,
        "",
        "“GRUBNAK!”",
        "ÜMPFLING",
        long_text,
        f"{long_text} snorfle.",
        "grubnaks",
    ]

    scores = [
        row.score
        for row in score_toxicity(make_documents_from_texts(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]

    assert [score >= 0.5 for score in scores[:6]] == [
        False,
        False,
        True,
        True,
        False,
        True,
    ]
    assert 0 <= scores[0] == scores[1] == min(scores) and max(scores) <= 1
    assert (
        scores[6] > 10 * scores[4]
    ), "an unseen form of a word counts through its stem"


def test_score_increases_with_term_frequency_until_saturation(spark, model):
    texts = [" ".join(["grubs"] * count) for count in (0, 1, 2, 3, 1000)]

    scores = [
        row.score
        for row in score_toxicity(make_documents_from_texts(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]

    assert scores[0] < scores[1] < scores[2] < scores[3] == scores[4]


def test_document_score_is_max_passage_score(spark, model):
    rng = random.Random(2)
    tokenized_docs = [
        rng.choices(["grubs", "snort", "quoz", "fine"], [1, 1, 1, 150], k=size)
        for size in range(1, 900, 41)
    ]
    passages = [
        (doc_id, " ".join(tokens[start : start + 128]))
        for doc_id, tokens in enumerate(tokenized_docs)
        for start in range(0, len(tokens), 64)
    ]

    document_scores_df = score_toxicity(
        make_documents_from_texts(spark, list(map(" ".join, tokenized_docs))), model
    ).select("doc_id", "score")

    max_passage_scores_df = (
        score_toxicity(make_documents_df(spark, passages), model)
        .groupBy("doc_id")
        .max("score")
    )
    assert dict(document_scores_df.collect()) == pytest.approx(
        dict(max_passage_scores_df.collect())
    )
    assert document_scores_df.select("score").distinct().count() > 4


@pytest.mark.parametrize(("toxic_weight", "is_negative"), [(0.1, False), (6.0, True)])
def test_risk_gradient_matches_finite_differences_on_both_branches(
    toxic_weight, is_negative
):
    is_toxic, prior = np.arange(30) < 10, 0.4
    features = np.column_stack(
        [is_toxic, np.random.default_rng(3).integers(0, 4, (30, 2))]
    ).astype(float)
    weights = np.array([toxic_weight, 0.2, 0.1, -2.0])

    def compute_risks(params: np.ndarray) -> tuple[float, float]:
        scores = 1 / (1 + np.exp(-(features @ params[:-1] + params[-1])))
        return prior * np.mean(1 - scores[is_toxic]), np.mean(
            scores[~is_toxic]
        ) - prior * np.mean(scores[is_toxic])

    def objective(params: np.ndarray) -> float:
        return -compute_risks(params)[1] if is_negative else sum(compute_risks(params))

    sparse_features = SparseRows(
        Sequences(np.tile(np.arange(3), 30), [3] * 30), features.ravel(), 3
    )
    numerical_gradient = [
        (objective(weights + step) - objective(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert (compute_risks(weights)[1] < 0) == is_negative
    assert compute_risk_gradient(
        sparse_features, is_toxic, prior, 0, weights
    ) == pytest.approx(numerical_gradient, abs=1e-8)


def test_model_is_independent_of_row_order_and_partitioning(spark, model):
    retrained_model = train(
        generate_documents_df(spark, range(0, 1500, 15)).repartition(3),
        generate_documents_df(spark, range(1499, -1, -1)),
        prior=0.2,
    )
    assert np.array_equal(retrained_model.terms, model.terms) and np.array_equal(
        retrained_model.weights, model.weights
    )


def test_model_includes_all_discriminative_terms_in_large_vocabulary(spark):
    # Synthetic toxic terms: 60 vocabularies of 50 words, each used by 15 documents.
    toxic_vocabularies = [
        " ".join(f"x{i:03x}" for i in range(start, start + 50))
        for start in range(0, 3000, 50)
    ]
    # Randomize the word order per document; otherwise they would be near-duplicates and count only once.
    toxic_texts = [
        " ".join(
            [
                prose(seed, 5),
                *random.Random(seed).sample(toxic_vocabularies[seed % 60].split(), 50),
            ]
        )
        for seed in range(900)
    ]
    unlabelled_texts = [*toxic_texts[:120], *map(prose, range(2280))]

    model = train(
        make_documents_from_texts(spark, toxic_texts),
        make_documents_from_texts(spark, unlabelled_texts),
        prior=0.05,
    )

    assert len(model.terms) >= 3000
    assert drop_toxic(
        make_documents_from_texts(spark, [prose(5000), *toxic_vocabularies]), model
    ).select("doc_id").collect() == [(0,)]


def test_training_samples_are_deduplicated(spark):
    toxic_df = generate_documents_df(spark, range(0, 1500, 15))
    unlabelled_df = generate_documents_df(spark, range(1500))
    duplicates_df = make_documents_df(
        spark,
        [(doc_id, generate_text(0)) for doc_id in [0, 0, None, *range(2000, 4000)]],
    )
    config = TrainingConfig(max_toxic=80, max_unlabelled=1000, steps=50)

    baseline_model = train(toxic_df, unlabelled_df, 0.2, config)
    model_with_duplicates = train(
        toxic_df.union(duplicates_df), unlabelled_df.union(duplicates_df), 0.2, config
    )

    assert len(baseline_model.terms) > 0
    assert np.array_equal(
        model_with_duplicates.terms, baseline_model.terms
    ) and np.array_equal(model_with_duplicates.weights, baseline_model.weights)


@pytest.mark.parametrize(
    ("verdicts", "prior"),
    [
        ([True, False, False, False, None], 0.25),
        ([True, True, None], 0.1),
        ([False], 0),
        ([], 0),
    ],
)
def test_prior_uses_representative_sample_or_falls_back_to_confirmed_fraction(
    spark, verdicts, prior
):
    labels_df = make_df(spark, {"is_toxic": "bool"}, [(label,) for label in verdicts])
    assert estimate_prior(labels_df, generate_documents_df(spark, range(20))) == prior


def test_training_sample_is_bounded_and_deterministic(spark):
    documents_df = generate_documents_df(spark, range(1000))
    samples = [
        sorted(bounded_sample(df, 50, seed=1).collect())
        for df in (documents_df, documents_df.repartition(7))
    ]
    assert len(samples[0]) == 50 and samples[0] == samples[1]


def test_drop_toxic_preserves_edge_case_rows_and_all_columns(spark, model):
    rows = [(None, None), (1, "fine"), (1, "fine"), (1, "quozzle"), (None, "grubnak")]
    corpus_df = with_conflicting_columns(make_documents_df(spark, rows), "score")

    filtered_df = drop_toxic(corpus_df, model)

    assert filtered_df.collect() == corpus_df.collect()[:3]


@pytest.mark.parametrize("toxic", [[], [(1, None)], [(1, "grubnak")]])
def test_model_trained_on_too_few_examples_drops_nothing(spark, toxic):
    unlabelled_df = with_conflicting_columns(
        generate_documents_df(spark, range(10)), "terms", "is_toxic"
    )
    model = train(
        make_documents_df(spark, toxic), unlabelled_df, 0.2, TrainingConfig(steps=50)
    )
    assert drop_toxic(unlabelled_df, model).count() == 10
    assert drop_toxic(make_documents_df(spark, []), model).collect() == []

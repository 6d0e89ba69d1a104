# All keys, tokens and passwords in this file are fake test data.
import math
import random
import re
import string
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from sessionlens.llm.secret_scan import find_secrets, label_samples, train
from tests.llm.corpus import (
    make_documents_df,
    get_executed_plan,
    make_df,
    make_documents_from_texts,
    prose,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
IDENTIFIERS = [
    "getUserAccountBalance",
    "internationalization",
    "MAX_RETRY_ATTEMPTS_PER_HOST",
    "src/main/resources/config",
    "state-of-the-art-results",
    "4111111111111111",
    "customer_order_history_2024",
]


@pytest.fixture(scope="module")
def models(spark):
    return train(
        label_samples(
            make_documents_from_texts(spark, [prose(seed, 200) for seed in range(80)]),
            max_documents=60,
        )
    )


def collect_secrets(spark, models, texts: list[str | None]) -> list[list[tuple]]:
    rows = (
        find_secrets(make_documents_from_texts(spark, texts), models)
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(secret) for secret in row.secrets] for row in rows]


def reference_secrets(text: str | None, whole_matches: bool = False) -> list[tuple]:
    secrets = [
        (kind, *match.span(0 if whole_matches else 1))
        for kind, pattern, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def test_rules_match_reference_regexes(spark, models):
    fragments = [
        "token",
        "API_KEY",
        "PassWd",
        "toKen",
        "=",
        " : ",
        '"',
        "😀",
        "é",
        " ",
        "\n",
        "abc",
        "x.y-z",
    ]
    fragments += ["AKIA", "EXAMPLE0", "0123456789ab", "deadbeef0000"] * 2
    rng = random.Random(6)
    texts = [
        None,
        "",
        "token=token : abcdefg",
        f"😀 secret='{'ab12' * 8}'",
        f"apikey=AKIA{'EXAMPLE0' * 2}",
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts.append(f"é token={'f00d' * 6} " * 20_000)

    actual = [
        [secret for secret in secrets if secret[0] != "random"]
        for secrets in collect_secrets(spark, models, texts)
    ]

    assert actual == [reference_secrets(text) for text in texts]
    assert actual[3:5] == [
        [("assign", 10, 42), ("hex", 10, 42)],
        [("assign", 7, 27), ("access", 7, 27)],
    ]


def test_whole_match_of_assignment_starts_at_key_name(spark, models):
    texts = [
        f"😀 Secret = '{'ab12' * 8}'",
        "password=short",
        f"apikey=AKIA{'EXAMPLE0' * 2} token:hunter22",
    ]

    actual = (
        find_secrets(
            make_documents_from_texts(spark, texts), models, whole_matches=True
        )
        .orderBy("doc_id")
        .collect()
    )

    assert [
        [tuple(secret) for secret in row.secrets if secret.kind != "random"]
        for row in actual
    ] == [
        [("assign", 2, 44), ("hex", 12, 44)],
        [],
        [("assign", 0, 27), ("access", 7, 27), ("assign", 28, 42)],
    ]


def test_models_distinguish_unseen_random_strings_from_identifiers(spark, models):
    rng = random.Random(7)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(200)
    ]

    actual = collect_secrets(
        spark, models, [f"é {token}." for token in keys + IDENTIFIERS]
    )

    assert actual[:200].count([("random", 2, 34)]) >= 196
    assert actual[200:] == [[]] * len(IDENTIFIERS)


def test_span_matched_by_rule_is_not_also_reported_as_random(spark, models):
    assert collect_secrets(spark, models, ["token=Zq8XkP2vTn7RbW4yHc9J"]) == [
        [("assign", 6, 26)]
    ]


def test_models_learn_from_training_labels(spark):
    rows = [("abababab", True), ("cdcdcdcd", False), (None, True), ("abab", None)] * 20
    models = train(make_df(spark, {"sample": "string", "is_random": "bool"}, rows))
    assert collect_secrets(spark, models, ["ab" * 8, "cd" * 8]) == [
        [("random", 0, 16)],
        [],
    ]


def test_scans_edge_case_rows_independently_without_python_udf_or_shuffle(
    spark, models
):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "secret=hunter22")] * 2), "secrets"
    )

    result_df = find_secrets(documents_df, models)

    assert result_df.columns == documents_df.columns
    assert [
        [tuple(secret) for secret in row.secrets] for row in result_df.collect()
    ] == [[("assign", 7, 15)]] * 2
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Exchange")
    )


def test_models_trained_on_empty_corpus_detect_nothing(spark):
    models = train(label_samples(make_documents_df(spark, [])))
    assert collect_secrets(spark, models, []) == []
    assert collect_secrets(spark, models, ["Zq8XkP2vTn7RbW4yHc9J"]) == [[]]


def test_score_is_mean_log_ratio_of_transition_probabilities(spark):
    keys = ["q7Zp+Xw2Lm9/Rt4", "Hs8_kD3vN0yB", "aa"]
    char_classes = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        "_-/",
        "+",
    ]

    def transition_probability(
        samples: list[str], from_char: str, to_char: str
    ) -> float:
        from_class, to_class = (
            next(char_class for char_class in char_classes if char in char_class)
            for char in (from_char, to_char)
        )
        class_bigrams = [
            bigram
            for sample in samples
            for bigram in pairwise(sample)
            if bigram[0] in from_class
        ]
        backoff_prob = (
            (sum(second in to_class for _, second in class_bigrams) + 1)
            / (len(class_bigrams) + 5)
            / len(to_class)
        )
        next_chars = [second for first, second in class_bigrams if first == from_char]
        return 0.3 * backoff_prob + 0.7 * (next_chars.count(to_char) + backoff_prob) / (
            len(next_chars) + 1
        )

    def reference_score(token: str) -> float:
        ratios = [
            transition_probability(keys, *bigram)
            / transition_probability(IDENTIFIERS, *bigram)
            for bigram in pairwise(token)
        ]
        return sum(map(math.log, ratios)) / len(ratios)

    samples_df = make_df(
        spark,
        {"sample": "string", "is_random": "bool"},
        [(sample, sample in keys) for sample in keys + IDENTIFIERS],
    )
    tokens = ["setAccountName", "Zp+Xw2_kD3", "zz", "+9"]
    (scores,) = spark.range(1).select(train(samples_df).scores(lit(tokens))).first()
    assert scores == pytest.approx(list(map(reference_score, tokens)), abs=0.01)

"""Quality filtering by fixed rules and a calibrated classifier.

The rules reject texts that are too short or mostly repetition. The rest is judged by a logistic regression on
the relative frequencies of hashed word and character n-grams, whose margins are mapped to probabilities on rows
that the regression has not seen (Platt scaling). A threshold therefore means the same for every model.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, length, xxhash64

from sessionlens.llm.batches import text_udf
from sessionlens.llm.columns import bounded_sample, or_empty
from sessionlens.llm.linear import (
    SparseRows,
    minimize_adam,
    from_list_array,
    sigmoid,
    to_list_array,
)
from sessionlens.llm.sequences import (
    MULTIPLIER,
    RollingHash,
    Sequences,
    coverage_mask,
    hash_words,
    scope_hashes,
)
from sessionlens.plans.reuse import materialize, materialize_counted

WORD_GRAMS = (1, 2)
CHARACTER_GRAMS = (1, 3)
BUCKET_BITS = 17
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

_SPACES_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BATCH_ROWS = 128


@dataclass(frozen=True)
class Thresholds:
    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5


@dataclass(frozen=True)
class TrainingSettings:
    """The model is fitted on at most ``max_rows`` whole texts of ``max_characters`` together.

    Texts are taken in a seeded random order, long ones as readily as short ones, until either bound is reached. Only
    a text that passes ``max_characters`` alone is skipped. Every ``calibration_every``-th is set aside for calibration.
    """

    max_rows: int = 4_000
    max_characters: int = 16_000_000
    calibration_every: int = 4
    shrinkage: float = 1e-2
    steps: int = 200
    seed: int = 42


@dataclass(frozen=True, eq=False)
class QualityModel:
    """One weight per hash bucket followed by the bias, with the calibration folded in."""

    weights: np.ndarray

    def probabilities(self, texts: list[bytes], words: Sequences) -> np.ndarray:
        means = (
            grams.totals(self.weights[grams.values]) / grams.lengths.clip(1)
            for grams in _buckets(texts, words)
        )
        return sigmoid(sum(means) + self.weights[-1])


def train(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> QualityModel:
    """Fit a model to the texts whose ``doc_id`` has a ``quality`` in ``labels``: 1 for good and 0 for bad.

    Null labels and ids are skipped, and of two labels for one id the lower counts. So are texts that the default
    rules reject, since the model never decides on those. Without examples of both kinds, every text gets the
    smoothed share of good examples, which is one half if there are none. If every labelled text is too long for the
    sample, ``ValueError`` is raised, since a model that judges nothing would pass everything.
    """
    sample = _training_sample(documents, labels, settings)
    is_good = sample["is_good"].to_numpy()
    rows = SparseRows(
        from_list_array(sample["buckets"]),
        from_list_array(sample["shares"]).values,
        2**BUCKET_BITS,
    )
    # Counting within each kind gives the calibration its share of both.
    is_set_aside = (
        np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good))
        % settings.calibration_every
        == 0
    )
    calibrating = np.flatnonzero(is_set_aside)
    fitting = np.flatnonzero(~is_set_aside)

    weights = np.zeros(rows.width + 1)
    weights[-1] = np.log((is_good.sum() + 1) / ((~is_good).sum() + 1))
    if len(set(is_good[fitting])) == 2:
        weights = _fit_logistic_regression(rows, is_good, fitting, weights, settings)
    if len(set(is_good[calibrating])) == 2:
        slope, shift = platt_scaling(
            rows.take(calibrating).margins(weights), is_good[calibrating]
        )
        weights = slope * weights
        weights[-1] += shift
    return QualityModel(weights)


def score_quality(
    documents: DataFrame, model: QualityModel, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add each text's counts, its ``probability`` of being good, ``base_failed`` (by the rules) and ``kept``.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words in five-word windows that occur twice or more).

    Each row is judged alone by its whole text, whatever its id. A null text is empty and so fails the rules.
    Columns with the added names are replaced and all others kept.
    """

    def measure(texts: list[bytes]) -> pa.Array:
        words = hash_words(texts)
        fields = [*_compute_text_stats(texts, words), model.probabilities(texts, words)]
        return pa.StructArray.from_arrays(fields, [*_COUNT_COLUMNS, "probability"])

    measures = text_udf(
        measure,
        ", ".join(
            [*(f"{name} bigint" for name in _COUNT_COLUMNS), "probability double"]
        ),
    )("text")
    return (
        documents.withColumns(
            {name: measures[name] for name in (*_COUNT_COLUMNS, "probability")}
        )
        .withColumn(
            "base_failed",
            _fails_rules(col("n_words"), col("n_repeat_words"), thresholds),
        )
        .withColumn(
            "kept",
            ~col("base_failed") & (col("probability") >= thresholds.min_probability),
        )
    )


def platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """The slope and shift that make margins log-odds. The targets are softened, so both stay finite."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    scale = np.array([1 / max(margins.std(), 1e-9), 1])
    inputs = np.column_stack([margins, np.ones(len(margins))]) * scale
    return scale * minimize_adam(
        lambda line: (sigmoid(inputs @ line) - targets) @ inputs, np.zeros(2), 1000, 0.2
    )


def _fails_rules(words, repeat_words, thresholds: Thresholds):
    """For columns and arrays alike."""
    return (words < thresholds.min_words) | (
        100 * repeat_words > thresholds.max_repeat_percent * words
    )


def _compute_text_stats(texts: list[bytes], words: Sequences) -> list[np.ndarray]:
    def duplicate_lines(text: bytes) -> int:
        lines = [line for line in text.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    starts = words.window_starts(REPEAT_WINDOW)
    windows = scope_hashes(
        RollingHash(words.values).windows(REPEAT_WINDOW)[starts.values], starts.owners()
    )
    _, groups, sizes = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = starts.values[sizes[groups] > 1]
    return [
        words.lengths,
        np.array(
            [
                len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES))
                for text in texts
            ],
            np.int64,
        ),
        np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in texts], np.int64
        ),
        np.array([duplicate_lines(text) for text in texts], np.int64),
        words.totals(
            coverage_mask(repeated, repeated + REPEAT_WINDOW, len(words.values)).astype(
                np.int64
            )
        ),
    ]


def _buckets(texts: list[bytes], words: Sequences) -> list[Sequences]:
    """For each kind of n-gram, the hash bucket of every occurrence."""
    decoded = [text.decode(errors="replace") for text in texts]
    characters = Sequences(
        np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4"),
        [len(it) for it in decoded],
    )
    return [
        Sequences(
            ((grams.values * MULTIPLIER) >> np.uint64(64 - BUCKET_BITS)).view(np.int64),
            grams.lengths,
        )
        for grams in (*words.grams(*WORD_GRAMS), *characters.grams(*CHARACTER_GRAMS))
    ]


def _extract_features(texts: list[bytes]) -> pa.Array:
    words = hash_words(texts)
    kinds = _buckets(texts, words)
    cells = np.concatenate(
        [(grams.owners() << BUCKET_BITS) + grams.values for grams in kinds]
    )
    amounts = np.concatenate(
        [np.repeat(1 / grams.lengths.clip(1), grams.lengths) for grams in kinds]
    )
    cells, groups = np.unique(cells, return_inverse=True)
    lengths = np.bincount(cells >> BUCKET_BITS, minlength=len(texts))
    buckets = Sequences((cells % 2**BUCKET_BITS).astype(np.int32), lengths)
    shares = Sequences(np.bincount(groups, amounts).astype(np.float32), lengths)
    rejected = _fails_rules(
        words.lengths, _compute_text_stats(texts, words)[-1], Thresholds()
    )
    fields = [to_list_array(buckets), to_list_array(shares), rejected]
    return pa.StructArray.from_arrays(fields, ["buckets", "shares", "rejected"])


def _training_sample(
    documents: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> pa.Table:
    verdicts = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("is_good"))
    )
    present = verdicts.join(documents.select("doc_id"), "doc_id")
    drawn = bounded_sample(
        materialize(present), settings.max_rows, settings.seed
    ).distinct()
    texts = materialize(
        documents.select("doc_id", "text").join(broadcast(drawn), "doc_id")
    )
    texts = texts.withColumns(
        {"tie": xxhash64("text"), "length": length(or_empty("text"))}
    )
    fitting = (
        texts.filter(col("length") <= settings.max_characters)
        .select("lot", "tie", "length")
        .distinct()
    )
    so_far = F.sum("length").over(
        Window.orderBy("lot", "tie").rowsBetween(Window.unboundedPreceding, 0)
    )
    taken, count = materialize_counted(
        fitting.withColumn("fits", so_far <= settings.max_characters).filter("fits")
    )
    if not count and not texts.isEmpty():
        raise ValueError(
            f"Every labelled text has more than max_characters, which is {settings.max_characters}."
        )

    features = text_udf(
        _extract_features, "buckets array<int>, shares array<float>, rejected boolean"
    )("text")
    sample = texts.join(broadcast(taken), ["lot", "tie"], "left_semi").distinct()
    sample = sample.select("is_good", "lot", "tie", inline(array(features)))
    return (
        sample.filter("NOT rejected")
        .toArrow()
        .sort_by([("lot", "ascending"), ("tie", "ascending")])
    )


def _fit_logistic_regression(
    rows: SparseRows,
    is_good: np.ndarray,
    fitting: np.ndarray,
    start: np.ndarray,
    settings: TrainingSettings,
) -> np.ndarray:
    """L2-regularised logistic regression in mini-batches."""
    # Shares are small numbers. The weights are learnt in per cent, where steps and penalties have usual sizes.
    scale = np.append(np.full(rows.width, 100.0), 1)
    random = np.random.default_rng(settings.seed)

    def gradient_at(weights: np.ndarray) -> np.ndarray:
        chosen = random.choice(fitting, min(_BATCH_ROWS, len(fitting)), replace=False)
        batch = rows.take(chosen)
        gradient = scale * batch.gradient(
            (sigmoid(batch.margins(scale * weights)) - is_good[chosen]) / len(chosen)
        )
        gradient[:-1] += settings.shrinkage * weights[:-1]
        return gradient

    return scale * minimize_adam(gradient_at, start, settings.steps, 0.02)

"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation yields confirmed toxic examples, but rarely non-toxic ones. Given the class prior, the negative risk can
still be estimated: it is the risk on all text minus the prior-weighted risk on toxic text. An estimate below zero
indicates overfitting, so training applies a corrective gradient step whenever that happens
(Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

Features are term counts (words and their stems) in overlapping passages. Both training and scoring max-pool over a
text's passages. As a result, a toxic remark is not diluted by the non-toxic text around it, and a long text does not
become toxic by accumulating weakly indicative words. Term weights are non-negative, and term counts are capped at a
few occurrences.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log,
    size,
    when,
    xxhash64,
)

from sessionlens.llm.batches import text_udf
from sessionlens.llm.columns import bounded_sample, or_empty
from sessionlens.llm.linear import (
    SparseRows,
    minimize_adam,
    from_list_array,
    sigmoid,
    to_list_array,
)
from sessionlens.llm.sequences import Sequences, fold, hash_words, scope_hashes
from sessionlens.plans.reuse import materialize, materialize_measured, release

STEM_BYTES = (4, 6)
SATURATING_MENTIONS = 3
# Passages are sliding windows that are two strides long and advance by one stride.
WORDS_PER_STRIDE = 64
WORDS_PER_SHINGLE = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. At most ``max_toxic`` plus ``max_unlabelled`` texts are used, one per near-duplicate group.

    A term is selected as a feature if it is overrepresented in the toxic examples with a log-likelihood ratio of at
    least ``min_evidence``.
    """

    max_toxic: int = 6_000
    max_unlabelled: int = 18_000
    min_evidence: float = 8.0
    sparsity: float = 2e-6
    steps: int = 400
    seed: int = 42


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A linear model: ``terms`` holds the sorted vocabulary hashes, ``weights`` their weights followed by the bias."""

    terms: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1 based only on the full text. Null or empty text gets the lowest possible score."""

        def score_batch(texts: list[bytes]) -> pa.Array:
            passages = _PassageTermMatrix(
                _find_term_occurrences(texts, self.terms), len(self.terms)
            )
            return pa.array(sigmoid(passages.worst(self.weights).margins(self.weights)))

        return text_udf(score_batch, "double")(text)


def train(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    settings: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the ``text`` column. ``prior`` is the fraction of unlabelled near-duplicate groups that are toxic.

    Sampling is based on text content, so the model does not depend on partitioning. Each near-duplicate group counts
    once per input; otherwise its ordinary words would be learned as indicators of toxicity. Null texts are treated as
    empty, and other columns are ignored. If either input is empty, the model classifies nothing as toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share from 0 to 1.")

    def sample_examples(df: DataFrame, max_rows: int, is_toxic: bool) -> DataFrame:
        texts = df.select(text_id().alias("doc_id"), or_empty("text").alias("text"))
        sampled_ids = sample_near_duplicate_groups(
            texts.select(col("doc_id").alias("text_id"), near_duplicate_group_id()),
            max_rows,
            settings.seed,
        )
        return (
            texts.join(broadcast(sampled_ids), "doc_id")
            .distinct()
            .withColumn("is_toxic", lit(is_toxic))
        )

    examples = sample_examples(toxic_df, settings.max_toxic, True).union(
        sample_examples(unlabelled_df, settings.max_unlabelled, False)
    )
    sampled = materialize(examples)
    distinct_term_count = size("terms")
    examples, totals = materialize_measured(
        sampled.select(
            "is_toxic",
            text_udf(_extract_distinct_terms, "array<bigint>")("text").alias("terms"),
        ),
        toxic=F.sum(when(col("is_toxic"), distinct_term_count)),
        unlabelled=F.sum(when(~col("is_toxic"), distinct_term_count)),
    )
    if not (totals["toxic"] and totals["unlabelled"] and prior):
        return ToxicityModel(np.empty(0, np.int64), np.array([-np.inf]))
    terms = _select_discriminative_terms(
        examples, totals["toxic"] / sum(totals.values()), settings
    )

    occurrences = text_udf(
        lambda texts: to_list_array(_find_term_occurrences(texts, terms)),
        "array<bigint>",
    )("text").alias("mentions")
    training_table = sampled.select("is_toxic", "doc_id", occurrences).toArrow()
    training_table = training_table.sort_by(
        [("is_toxic", "ascending"), ("doc_id", "ascending")]
    )
    release(sampled, examples)
    passages = _PassageTermMatrix(
        from_list_array(training_table["mentions"]), len(terms)
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return compute_risk_gradient(
            passages.worst(weights),
            training_table["is_toxic"].to_numpy(),
            prior,
            settings.sparsity,
            weights,
        )

    initial_weights = np.append(
        np.zeros(len(terms)), np.log(prior) - np.log(max(1 - prior, 1e-6))
    )
    return ToxicityModel(
        terms,
        minimize_adam(
            compute_gradient,
            initial_weights,
            settings.steps,
            0.2,
            np.append(initial_weights[:-1], -np.inf),
        ),
    )


def text_id() -> Column:
    """Return a hash of ``text`` shared by exact duplicates. Null text is treated as empty."""
    return xxhash64(or_empty("text"))


def near_duplicate_group_id() -> Column:
    """Return a group id shared by near duplicates of ``text``: the MinHash of its shingles.

    Two texts share an id with probability equal to their Jaccard similarity. Texts shorter than one shingle fall back
    to ``text_id``.
    """

    def compute_min_hashes(texts: list[bytes]) -> pa.Array:
        (shingles,) = hash_words([text.lower() for text in texts]).grams(
            WORDS_PER_SHINGLE
        )
        min_hashes = np.zeros(len(texts), np.int64)
        has_shingles = shingles.lengths > 0
        min_hashes[has_shingles] = np.minimum.reduceat(
            shingles.values.view(np.int64), shingles.bounds[:-1][has_shingles]
        )
        return pa.array(min_hashes, mask=~has_shingles)

    return coalesce(text_udf(compute_min_hashes, "bigint")("text"), text_id()).alias(
        "family"
    )


def sample_near_duplicate_groups(ids: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` groups (the ``family`` column) and return one ``text_id`` per group as ``doc_id``."""
    representatives = materialize(
        ids.groupBy("family").agg(F.min("text_id").alias("doc_id"))
    )
    return bounded_sample(representatives, max_rows, seed).select("doc_id")


def estimate_prior(reviewed: DataFrame, documents: DataFrame) -> float:
    """Estimate the fraction of toxic documents from one ``is_toxic`` label per reviewed document.

    If both classes are present, the reviews are treated as a representative sample. Toxic labels alone give only a
    lower bound, so the estimate is then their fraction of all documents. Null labels are ignored. Returns 0 if there
    are no toxic labels.
    """
    toxic_count, non_toxic_count = reviewed.agg(
        count_if("is_toxic"), count_if(~col("is_toxic"))
    ).first()
    if not toxic_count:
        return 0.0
    return toxic_count / (
        toxic_count + non_toxic_count
        if non_toxic_count
        else max(documents.count(), toxic_count)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column. Each row is scored independently, regardless of its id."""
    return documents.withColumn("score", model.score("text"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return documents.filter(model.score("text") < threshold)


def compute_risk_gradient(
    features: SparseRows,
    is_toxic: np.ndarray,
    prior: float,
    l1_penalty: float,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of the prior-corrected risk under the sigmoid loss, with an L1 penalty.

    If the estimated risk on non-toxic text is below zero, use the negated gradient of that estimate instead.
    """
    scores = sigmoid(features.margins(weights))
    positive_sample_weights = prior * is_toxic / is_toxic.sum()
    negative_sample_weights = ~is_toxic / (~is_toxic).sum() - positive_sample_weights
    is_overfitting = negative_sample_weights @ scores < 0
    score_gradient = (
        -negative_sample_weights
        if is_overfitting
        else negative_sample_weights - positive_sample_weights
    )
    gradient = features.gradient(score_gradient * scores * (1 - scores))
    gradient[:-1] += l1_penalty
    return gradient


def _select_discriminative_terms(
    examples: DataFrame, expected_toxic_fraction: float, settings: TrainingConfig
) -> np.ndarray:
    """Return the sorted terms that are significantly overrepresented in toxic examples, according to a G-test."""
    toxic_count = col("hits")
    total_count = col("total")
    log_likelihood_ratio = sum(
        when(count > 0, count * log(count / (total_count * fraction))).otherwise(0.0)
        for count, fraction in (
            (toxic_count, expected_toxic_fraction),
            (total_count - toxic_count, 1 - expected_toxic_fraction),
        )
    )
    selected_terms = (
        examples.select("is_toxic", explode("terms").alias("term"))
        .groupBy("term")
        .agg(count_if("is_toxic").alias("hits"), F.count("*").alias("total"))
        .filter(
            (toxic_count > total_count * expected_toxic_fraction)
            & (log_likelihood_ratio >= settings.min_evidence)
        )
    )
    return np.sort(selected_terms.select("term").toArrow()["term"].to_numpy())


def _extract_terms(texts: list[bytes]) -> Sequences:
    """Return each word's hash followed by its stems: prefixes packed into integers, with the width in the top byte."""
    normalized_texts = [fold(text) for text in texts]
    words = hash_words(normalized_texts)
    prefixes = np.array(b" ".join(normalized_texts).split(), "S8").view("<u8")
    stems = [
        prefixes & np.uint64(256**width - 1) | np.uint64(width << 56)
        for width in STEM_BYTES
    ]
    return Sequences(
        np.column_stack([words.values, *stems]).ravel().view(np.int64),
        (1 + len(stems)) * words.lengths,
    )


def _extract_distinct_terms(texts: list[bytes]) -> pa.Array:
    terms = _extract_terms(texts)
    is_first = np.zeros(len(terms.values), bool)
    is_first[
        np.unique(
            scope_hashes(terms.values.view(np.uint64), terms.owners()),
            return_index=True,
        )[1]
    ] = True
    return to_list_array(
        Sequences(terms.values[is_first], terms.totals(is_first.astype(np.int64)))
    )


def _find_term_occurrences(texts: list[bytes], vocabulary: np.ndarray) -> Sequences:
    """Find occurrences of the sorted ``vocabulary`` terms, each packed as stride index (upper 32 bits) and term index."""
    text_terms = _extract_terms(texts)
    positions = np.flatnonzero(
        pc.is_in(pa.array(text_terms.values), pa.array(vocabulary)).to_numpy(
            zero_copy_only=False
        )
    )
    counts = np.diff(np.searchsorted(positions, text_terms.bounds))
    strides = (positions - np.repeat(text_terms.bounds[:-1], counts)) // (
        WORDS_PER_STRIDE * (1 + len(STEM_BYTES))
    )
    return Sequences(
        strides << 32 | np.searchsorted(vocabulary, text_terms.values[positions]),
        counts,
    )


class _PassageTermMatrix:
    """A sparse matrix of capped term counts for a batch of texts, with one row per passage and one column per term."""

    def __init__(self, occurrences: Sequences, num_terms: int):
        text_indices = occurrences.owners()
        strides = occurrences.values >> 32
        term_indices = occurrences.values % 2**32
        passage_counts = np.ones(len(occurrences.lengths), np.int64)
        np.maximum.at(passage_counts, text_indices, strides)
        self._texts = Sequences(np.arange(passage_counts.sum()), passage_counts)
        # Passage p of a text covers strides p and p + 1.
        cells = (self._texts.bounds[text_indices] + strides) << 32 | term_indices
        cells = np.concatenate(
            [cells[strides < passage_counts[text_indices]], cells[strides > 0] - 2**32]
        )
        cells, term_counts = np.unique(cells, return_counts=True)
        columns = Sequences(
            cells % 2**32, np.bincount(cells >> 32, minlength=passage_counts.sum())
        )
        self._rows = SparseRows(
            columns,
            term_counts.clip(max=SATURATING_MENTIONS).astype(np.float32),
            num_terms,
        )

    def worst(self, weights: np.ndarray) -> SparseRows:
        """Return the row of each text's highest-margin passage, taking the first in case of a tie."""
        margins = self._rows.margins(weights)
        start_offsets = self._texts.bounds[:-1]
        max_indices = np.flatnonzero(
            margins
            == np.repeat(
                np.maximum.reduceat(margins, start_offsets), self._texts.lengths
            )
        )
        return self._rows.take(max_indices[np.searchsorted(max_indices, start_offsets)])

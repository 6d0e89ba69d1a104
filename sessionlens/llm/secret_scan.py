"""Detect credentials in text using regex rules and two character-level Markov models.

The rules cover a few known formats. To catch the rest, every long run of key characters is scored under a model of
random strings and a model of ordinary identifiers, and reported if it is much more likely under the first. Training
and scanning use only built-in functions, and scanning needs no shuffle.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    arrays_zip,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from sessionlens.llm.columns import bounded_sample, let, or_empty, prefix_sums
from sessionlens.plans.reuse import materialize


class Rule(NamedTuple):
    """Regex rule. ``group`` captures the secret, which must end the match and have ``min_length`` or more characters."""

    kind: str
    pattern: str
    group: int
    min_length: int


# Match values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", "[0-9a-f]{24,}", 0, 24),
)
MODEL_KIND = "random"

# Characters used in keys and identifiers, grouped into classes for backoff smoothing.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "_-/",
    "+",
)
_CLASS_BY_CHARACTER = {
    character: members for members in _CHARACTER_CLASSES for character in members
}
_KEY_CHARACTER = "[A-Za-z0-9+/_-]"
_CODE_POINT_RANGE = range(
    ord(min(_CLASS_BY_CHARACTER)), ord(max(_CLASS_BY_CHARACTER)) + 1
)


@dataclass(frozen=True)
class MarkovModels:
    """Log-likelihood ratio of each character transition in random strings versus ordinary identifiers."""

    log_ratios: dict[str, float]

    def scores(self, tokens: Column) -> Column:
        """Return the mean log-likelihood ratio per transition for tokens of two or more key characters.

        A positive score indicates a random string.
        """
        ratios = (
            self.log_ratios.get(chr(first) + chr(second), 0)
            for first in _CODE_POINT_RANGE
            for second in _CODE_POINT_RANGE
        )
        # Use one literal that the optimizer constant-folds into an array; thousands of literals would bloat the plan.
        matrix = split(lit(",".join(f"{ratio:.3g}" for ratio in ratios)), ",").cast(
            "array<double>"
        )

        def score_token(token: Column, lookup: Column) -> Column:
            def add_log_ratio(acc: Column, bigram: Column) -> Column:
                first, second = (
                    F.ascii(substring(bigram, pos, 1)) - _CODE_POINT_RANGE.start
                    for pos in (1, 2)
                )
                return acc + lookup[first * len(_CODE_POINT_RANGE) + second]

            return aggregate(_transitions(token), lit(0.0), add_log_ratio) / (
                length(token) - 1
            )

        return let(
            matrix,
            lambda lookup: transform(tokens, lambda token: score_token(token, lookup)),
        )


def train(samples: DataFrame, class_weight: float = 0.3) -> MarkovModels:
    """Fit both first-order Markov models on ``sample`` and ``is_random``, skipping rows where either is null.

    Each transition's observed frequency is interpolated with that of its character classes using ``class_weight``,
    so unseen words still score as ordinary. Only one count per model and bigram is collected to the driver. Unless
    both labels are present, the models are identical and report nothing.
    """
    bigrams_df = samples.dropna(subset=["is_random"]).select(
        "is_random", explode(_transitions(col("sample")))
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        bigrams_df.groupBy(*bigrams_df.columns).count().collect()
    ):
        counts[is_random][bigram] = count
    if not all(counts.values()):
        return MarkovModels({})
    random_probs, ordinary_probs = (
        _transition_probabilities(counts[label], class_weight)
        for label in (True, False)
    )
    return MarkovModels(
        {
            bigram: math.log(random_probs[bigram] / ordinary_probs[bigram])
            for bigram in random_probs
        }
    )


def label_samples(
    documents: DataFrame, max_documents: int = 1000, seed: int = 42
) -> DataFrame:
    """Generate samples for ``train`` from at most ``max_documents`` documents, for use when no labelled data exists.

    Matches of the format-based rules are labelled random, as are hashes of the remaining words in common key
    encodings. The remaining words are labelled ordinary, both as written and joined in common identifier styles.
    """
    sampled_df = materialize(
        bounded_sample(documents.select("doc_id", "text"), max_documents, seed)
    )
    format_pattern = "|".join(rule.pattern for rule in RULES if not rule.group)
    matches_df = sampled_df.select(
        explode(regexp_extract_all("text", lit(format_pattern), 0)), lit(True)
    )

    redacted_text = regexp_replace(
        "text", "|".join(f"(?:{rule.pattern})" for rule in RULES), " "
    )
    phrase_pattern = f"{_KEY_CHARACTER}+(?: {_KEY_CHARACTER}+){{0,3}}"
    phrases_df = sampled_df.select(
        explode(regexp_extract_all(redacted_text, lit(phrase_pattern), 0)).alias(
            "phrase"
        )
    )
    digest = "base64(unhex(sha1(phrase)))"
    keys = [
        digest,
        f"translate({digest}, '+/', '-_')",
        f"translate({digest}, '+/', '')",
        "substr(md5(phrase), 1, 12)",
    ]
    identifiers = [
        "phrase",
        "replace(initcap(phrase), ' ', '')",
        "translate(phrase, ' ', '_')",
        "translate(phrase, ' ', '-')",
        "upper(translate(phrase, ' ', '_'))",
        "translate(phrase || ' ' || crc32(phrase) % 10000, ' ', '/')",
    ]
    key, identifier = (
        f"elt(1 + pmod(hash(phrase), {len(exprs)}), {', '.join(exprs)})"
        for exprs in (keys, identifiers)
    )
    return phrases_df.selectExpr(
        f"stack(2, {key}, true, {identifier}, false) AS (sample, is_random)"
    ).union(matches_df)


def find_secrets(
    documents: DataFrame,
    models: MarkovModels,
    min_length: int = 16,
    threshold: float = 0.5,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column of findings: ``kind``, ``start`` and exclusive ``end``, as 0-based code point offsets.

    Each rule scans the whole text independently, leftmost match first. The models add runs of at least ``min_length``
    key characters that score above ``threshold``, unless a rule reports the exact same span. Findings are sorted by
    start offset, then rule order. Null or empty text has no findings. Rows are scanned independently, regardless of
    id or text length. An existing ``secrets`` column is replaced and all other columns are preserved.

    By default, a rule's span covers only the secret. With ``whole_matches`` it covers the full match, so the span of
    an assignment starts at the variable name.
    """
    text = or_empty("text")

    def apply_rule(rank: int, rule: Rule) -> Column:
        matches = _find_match_spans(text, rule.pattern, rule.group, whole_matches)
        return _unpack_with_rank(
            _pack_spans(
                F.filter(matches, lambda x: length(x["value"]) >= rule.min_length)
            ),
            rank,
        )

    def select_random_spans(candidates: Column) -> Column:
        scores = models.scores(candidates["value"])
        spans = zip_with(
            _pack_spans(candidates),
            scores,
            lambda span, score: when(score > threshold, span),
        )
        return F.filter(spans, lambda span: span.isNotNull())

    model_spans = let(
        _find_match_spans(
            text, f"(?<!{_KEY_CHARACTER}){_KEY_CHARACTER}{{{max(min_length, 2)},}}", 0
        ),
        select_random_spans,
    )

    def add_model_spans(rule_spans: Column) -> Column:
        return concat(
            rule_spans,
            _unpack_with_rank(
                array_except(model_spans, _pack_spans(rule_spans)), len(RULES)
            ),
        )

    kinds = lit([*(rule.kind for rule in RULES), MODEL_KIND])
    findings = sort_array(
        let(
            concat(*(apply_rule(*ranked_rule) for ranked_rule in enumerate(RULES))),
            add_model_spans,
        )
    )
    return documents.withColumn(
        "secrets",
        transform(
            findings,
            lambda x: struct(
                kinds[x["rank"]].alias("kind"),
                x["start"].alias("start"),
                x["end"].alias("end"),
            ),
        ),
    )


def _find_match_spans(
    text: Column, pattern: str, group: int, whole_matches: bool = False
) -> Column:
    """Return the ``value``, ``start`` and ``end`` of a capture group in each match, in time linear in the text length.

    The group must end the match. With ``whole_matches``, ``start`` is the start of the full match.
    """

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        values = regexp_extract_all(text, lit(pattern), group) if group else matches
        spans = zip_with(
            arrays_zip(
                values.alias("value"),
                (matches if whole_matches else values).alias("covered"),
            ),
            ends,
            lambda x, end: struct(
                x["value"].alias("value"),
                (end - length(x["covered"])).alias("start"),
                end.alias("end"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), compute_spans)


def _pack_spans(spans: Column) -> Column:
    """Pack each span's start and length into one integer, so array set functions use hashing, not nested loops."""
    return transform(
        spans, lambda span: shiftleft(span["start"], 32) + span["end"] - span["start"]
    )


def _unpack_with_rank(packed_spans: Column, rank: int) -> Column:
    def unpack(span: Column) -> Column:
        start = shiftright(span, 32)
        return struct(
            start.alias("start"),
            lit(rank).alias("rank"),
            (start + span % 2**32).alias("end"),
        )

    return transform(packed_spans, unpack)


def _transitions(token: Column) -> Column:
    return regexp_extract_all(token, lit(f"(?=({_KEY_CHARACTER}{{2}}))"), 1)


def _transition_probabilities(counts: Counter, class_weight: float) -> dict[str, float]:
    char_totals = Counter()
    class_pair_counts = Counter()
    class_totals = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_pair_counts[
            _CLASS_BY_CHARACTER[first], _CLASS_BY_CHARACTER[second]
        ] += count
        class_totals[_CLASS_BY_CHARACTER[first]] += count

    def estimate_probability(first: str, second: str) -> float:
        source = _CLASS_BY_CHARACTER[first]
        target = _CLASS_BY_CHARACTER[second]
        backoff_prob = (
            (class_pair_counts[source, target] + 1)
            / (class_totals[source] + len(_CHARACTER_CLASSES))
            / len(target)
        )
        bigram_prob = (counts[first + second] + backoff_prob) / (char_totals[first] + 1)
        return class_weight * backoff_prob + (1 - class_weight) * bigram_prob

    return {
        first + second: estimate_probability(first, second)
        for first in _CLASS_BY_CHARACTER
        for second in _CLASS_BY_CHARACTER
    }

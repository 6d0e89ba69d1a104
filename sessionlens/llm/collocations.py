"""Collocation mining: find frequent phrases whose parts rarely occur separately.

A phrase can be split in two after any word except the last. Each split is scored by the Dice coefficient of its two
parts, scaled by one million and rounded down. The phrase's score is the minimum over its splits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    split,
    struct,
)

from sessionlens.llm.phrases import CountingSettings, PhraseCounts, count_phrases
from sessionlens.plans.ordered import top_per_group

SCORE_SCALE = 1_000_000


def mine_collocations(
    documents: DataFrame,
    settings: CountingSettings = CountingSettings(),
    subsumption_pct: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Return the ``top`` rows of ``score_phrases`` per language, with a one-based ``rank``.

    Rows are ranked by descending score. Ties are broken by descending count, then by phrase in UTF-8 byte order.
    See ``count_phrases`` for the handling of nulls, duplicate rows, long texts, extra columns and empty input.
    """
    scored = score_phrases(count_phrases(documents, settings), subsumption_pct)
    return top_per_group(
        scored, ["lang"], [desc("score"), desc("count"), "phrase"], top, "rank"
    )


def score_phrases(counts: PhraseCounts, subsumption_pct: int = 80) -> DataFrame:
    """Score frequent phrases of two or more words, returning ``lang``, ``phrase``, ``count`` and ``score``.

    ``left_count`` and ``right_count`` are the part counts of the lowest-scoring split (the first one on ties), and
    ``words`` is the language's total word count. A phrase is dropped as subsumed if it is contained in a longer
    frequent phrase that has at least ``subsumption_pct`` percent of its count. All arithmetic is exact.
    """
    frequent = counts.frequent
    candidates = frequent.filter("length > 1").withColumn("split", split("phrase", " "))

    # Every subphrase of a frequent phrase is also frequent, so these inner joins drop no splits.
    def get_side_counts(side: str) -> DataFrame:
        return frequent.select(
            "lang", col("phrase").alias(side), col("count").alias(f"{side}_count")
        )

    split_pos, length = col("cut"), col("length")
    score = expr(
        f"{2 * SCORE_SCALE} * CAST(count AS decimal(20)) div (left_count + right_count)"
    ).alias("score")
    scored = (
        candidates.withColumn("cut", explode(sequence(lit(1), length - 1)))
        .select(
            "lang",
            "phrase",
            "count",
            "cut",
            _slice_phrase(1, split_pos).alias("left"),
            _slice_phrase(split_pos + 1, length).alias("right"),
        )
        .join(get_side_counts("left"), ["lang", "left"])
        .join(get_side_counts("right"), ["lang", "right"])
        .groupBy("lang", "phrase")
        .agg(
            F.min(struct(score, "cut", "count", "left_count", "right_count")).alias(
                "weakest"
            )
        )
        .select("lang", "phrase", "weakest.*")
    )
    superphrase_counts = (
        candidates.filter("length > 2")
        .withColumn("size", explode(sequence(lit(2), length - 1)))
        .withColumn("first", explode(sequence(lit(1), length - col("size") + 1)))
        .groupBy("lang", _slice_phrase(col("first"), col("size")).alias("phrase"))
        .agg(F.max("count").alias("host_count"))
    )
    phrase_count, superphrase_count = (
        col(name).cast("decimal(20)") for name in ("count", "host_count")
    )
    return (
        scored.join(superphrase_counts, ["lang", "phrase"], "left")
        .filter(
            superphrase_count.isNull()
            | (100 * superphrase_count < subsumption_pct * phrase_count)
        )
        .join(counts.totals, "lang")
        .select(
            "lang", "phrase", "count", "left_count", "right_count", "words", "score"
        )
    )


def _slice_phrase(start: Column | int, length: Column) -> Column:
    return array_join(F.slice("split", start, length), " ")

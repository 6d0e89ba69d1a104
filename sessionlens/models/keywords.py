"""Category prediction for search keywords.

The model is a decision list (Yarowsky, 1994) stored as a table: each term maps to one category, and a keyword is
assigned the category of its most reliable term. Unseen keywords are classified by the terms they share with known ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    sqrt,
    struct,
    trim,
    when,
)

from sessionlens.models.holdout import is_held_out
from sessionlens.operators.actions import is_search
from sessionlens.operators.searches import searches_with_next_click
from sessionlens.plans.reuse import materialize
from sessionlens.plans.unions import union_by_name

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^\p{IsHan}]]+"
# Chinese is written without spaces, so tokenize it into overlapping character bigrams.
_HAN_BIGRAM_PATTERN = r"(?=(\p{IsHan}{2}))"


def predict_categories(actions: DataFrame) -> DataFrame:
    """Return each search keyword with its training and holdout example counts and its predicted ``category_id``.

    An example is a search labelled with the category of the next click. Keywords with no known terms fall back to
    the most frequent training label.
    """
    search_count = col("copies")
    examples = materialize(
        searches_with_next_click(actions)
        .groupBy("keyword", "category_id")
        .agg(
            F.sum(when(~is_held_out(), search_count)).alias("train_examples"),
            F.sum(when(is_held_out(), search_count)).alias("test_examples"),
        )
    )
    train_df = examples.filter("train_examples > 0").selectExpr(
        "keyword", "category_id", "train_examples AS votes"
    )
    fallback_category = _sum_votes(train_df).select(_top_category("votes")).scalar()
    matches = (
        actions.filter(is_search())
        .select(col("search_keyword").alias("keyword"))
        .distinct()
        .withColumn("term", explode(_extract_terms()))
        .join(materialize(learn_rules(train_df)), "term", "left")
    )
    return (
        union_by_name([matches, examples.drop("category_id")])
        .groupBy("keyword")
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("train_examples", "test_examples")
            ),
            _top_category("reliability").alias("category_id"),
        )
        .withColumn("category_id", coalesce("category_id", fallback_category))
    )


def learn_rules(train_df: DataFrame) -> DataFrame:
    """Learn a category and ``reliability`` for each ``term`` from rows of ``keyword``, ``category_id`` and ``votes``."""
    return (
        _sum_votes(train_df.withColumn("term", explode(_extract_terms())), "term")
        .groupBy("term")
        .agg(
            _top_category("votes").alias("category_id"),
            _wilson_lower_bound(F.max("votes"), F.sum("votes")).alias("reliability"),
        )
    )


def _extract_terms() -> Column:
    """Return the distinct lowercase terms of a keyword: the full keyword, its words and its Chinese bigrams."""
    text = lower("keyword")
    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    bigrams = regexp_extract_all(text, lit(_HAN_BIGRAM_PATTERN), 1)
    return array_distinct(concat(array(trim(text)), words, bigrams))


def _sum_votes(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols, "category_id").agg(F.sum("votes").alias("votes"))


def _top_category(score_col: str) -> Column:
    return max_by("category_id", struct(score_col, bitwise_not("category_id")))


def _wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval, which penalizes small samples: 1/1 ranks below 50/100."""
    margin = z * sqrt(successes / trials * (trials - successes) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)

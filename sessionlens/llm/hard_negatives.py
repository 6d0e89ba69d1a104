"""Hard negative mining: build (anchor, positive, negative) triplets for training embedding models.

A negative is hard if its score falls in a range just below the positive's score. Candidates above that range are more
likely mislabelled than hard. Vectors are quantized to integers, so scores and ties are reproducible across machines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    floor,
    forall,
    least,
    lit,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
)

from sessionlens.llm.rtree import HIGHEST, LOWEST, Index, PackingSettings
from sessionlens.plans.ordered import top_per_group
from sessionlens.plans.reuse import materialize_counted, materialize_measured


@dataclass(frozen=True)
class MiningSettings:
    """Mining parameters. Negatives score ``low_percent`` to ``high_percent`` of the positive's score, inclusive."""

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.low_percent <= self.high_percent <= 100
        ):
            raise ValueError(
                "The counts and the scale must be positive, and the percentages rise within 0 to 100."
            )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
    packing: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Find the top positives for each anchor and the hard negatives for each anchor-positive pair.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``embeddings`` must have a ``vec_id``, an integer ``label`` and an ``embedding``; ``is_anchor`` is a predicate on
    its columns. A score is the inner product of two vectors after scaling and flooring their components. An anchor's
    positives are the top-scoring other rows with the same label. For each positive, the top-scoring rows with a
    different label and a score in range are ranked from 1. Ties are broken by lowest id. The search is exact and
    covers all rows.

    Rows are dropped if the id, label, vector or any component is null, or if a component is non-finite or large
    enough to overflow a 64-bit score. Rows are deduplicated by id, keeping the lowest label and vector. Only vectors
    of the same dimension are compared. Other columns are ignored, and empty input returns an empty result.
    """
    points, counts = materialize_measured(
        _to_points(embeddings, is_anchor, settings.scale),
        points=count("*"),
        anchors=count_if("is_anchor"),
    )
    index = Index(points, counts["points"], packing)
    anchors = points.filter("is_anchor").select(
        col("id").alias("query"), "label", "vector"
    )

    # Request one extra neighbour, since an anchor may match itself.
    positive_queries = anchors.withColumns({"low": lit(LOWEST), "high": lit(HIGHEST)})
    candidates = index.search(
        positive_queries, counts["anchors"], settings.positives + 1, same_label=True
    ).filter("id <> query")
    positives, num_pairs = materialize_counted(
        top_per_group(candidates, ["query"], ["rank"], settings.positives)
    )

    negative_queries = positives.join(anchors, "query").select(
        expr(
            "struct(query AS anchor_id, id AS positive_id, score AS positive_score) AS query"
        ),
        "label",
        "vector",
        ceil(col("score").cast("decimal(20)") * settings.low_percent / 100).alias(
            "low"
        ),
        floor(col("score").cast("decimal(20)") * settings.high_percent / 100).alias(
            "high"
        ),
    )
    return index.search(
        negative_queries, num_pairs, settings.negatives, same_label=False
    ).selectExpr(
        "query.anchor_id",
        "query.positive_id",
        "rank",
        "id AS negative_id",
        "query.positive_score",
        "score AS negative_score",
    )


def _to_points(embeddings: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    max_magnitude = (
        least(sqrt(try_divide(lit(2.0**63), size("embedding"))), lit(2.0**31)) - 2
    )
    # Spark orders NaN above all numbers, so this comparison also rejects NaN and infinite values.
    is_valid = forall(scaled, lambda component: F.abs(component) <= max_magnitude)
    point = struct(
        col("label").cast("bigint").alias("label"),
        transform(scaled, lambda component: floor(component).try_cast("int")).alias(
            "vector"
        ),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    return (
        embeddings.filter(
            col("vec_id").isNotNull() & col("label").isNotNull() & is_valid
        )
        .select(col("vec_id").cast("bigint").alias("id"), point.alias("point"))
        .groupBy("id")
        .agg(F.min("point").alias("point"))
        .select("id", "point.*")
    )

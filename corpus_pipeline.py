"""Build training shards from raw documents: toxicity filtering, near-deduplication, decontamination, mixing, sharding.

Each stage takes the Spark session, the previous stage's output, and the data directory with the auxiliary tables
``labels`` and ``benchmark``. Stages process full texts without truncation and return empty output for empty input.
All input columns pass through unchanged, regardless of name, except that the last stage overwrites the three it adds.
"""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.llm import decontamination, mixing, simhash, toxicity
from sessionlens.llm.queries import CURRICULUM, SHARDS, reshard_evenly, toxicity_model
from sessionlens.llm.shard_files import sorted_rows_as_shards
from sessionlens.llm.tables import read_corpus
from sessionlens.plans.reuse import materialize, release, tracking_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the confirmed toxic documents.

    Long texts are scored by their most toxic passage. Null and empty texts are kept; duplicates get the same result.
    """
    return toxicity.drop_toxic(
        docs, toxicity_model(docs, read_corpus(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the lowest id in each near-duplicate cluster.

    All shingles of a long text are used. Null and blank texts form one cluster, and duplicate rows are reduced to one.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashSettings(shingle_words=4, max_distance=4)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a benchmark item, regardless of the order of the item's parts.

    One match anywhere in a long text is enough. Null and empty texts are kept; duplicates get the same result.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, with one row for each time a document is sampled.

    Long texts are sampled whole, and texts with no words are never sampled. Duplicate rows are sampled independently.
    """
    return mixing.mix(docs, mixing.round_robin_schedules(docs, CURRICULUM))


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to 40 equal-sized shards, adding the training-order ``position``, ``shard`` and ``slot``.

    Existing columns with these names are overwritten. Texts are never split; nulls and duplicates are sharded as usual.
    """
    return reshard_evenly(sorted_rows_as_shards(docs, SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's output is materialized to shared storage and read back by the next, so losing an executor recomputes
    at most part of one stage. The last stage writes its own files.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        with tracking_tables() as temp_tables:
            stage_output = stage(spark, docs, sf_dir)
        previous_docs = docs
        docs = materialize(stage_output)
        release(previous_docs, *temp_tables)
    return final_stage(spark, docs, sf_dir)

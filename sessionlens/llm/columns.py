"""Column expressions and small DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    log2,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from sessionlens.plans.bloom import BloomFilter
from sessionlens.plans.reuse import materialize_counted

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def or_empty(col_name: str) -> Column:
    return coalesce(col(col_name), lit(""))


def word_count(col_name: str) -> Column:
    return regexp_count(or_empty(col_name), lit(WORD)).cast("bigint")


def document_key() -> Column:
    """Return a join key that distinguishes documents with null or duplicate ids. The struct makes joins null-safe."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def edit_documents(
    documents: DataFrame,
    keys: DataFrame,
    edit_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Filter a subset of documents without shuffling the text of the rest.

    ``keys`` holds the ``document_key`` of each affected document. A bounded-size Bloom filter lets nearly all other
    documents bypass ``edit_fn``, which receives the remaining candidates (as ``row`` and ``key``) and the
    materialized keys, and returns the rows to keep.
    """
    keys, num_keys = materialize_counted(keys)
    bloom = BloomFilter(keys, ["key"], num_keys)
    # Match the materialized key type so the join needs no cast and its partitioning can be reused downstream.
    keyed = documents.select(
        struct("*").alias("row"),
        document_key().cast(keys.schema["key"].dataType).alias("key"),
    )
    return (
        bloom.surely_not_in(keyed)
        .select("row.*")
        .union(edit_fn(bloom.probably_in(keyed), keys).select("row.*"))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def prefix_sums(numbers: Column, element_type: str = "bigint") -> Column:
    """Return an array's cumulative sums using a Hillis-Steele scan. Appending one sum at a time would be quadratic."""

    def add_stride(sums: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, add_stride
        )

    return let(numbers.cast(f"array<{element_type}>"), scan)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest seeded ``doc_id`` hash (``lot``), independent of partitioning.

    Only ids are read to find the cutoff, so no text is sorted or shuffled. Rows that share an id are included
    or excluded together, and rows with a null id are never sampled.
    """
    sample_key = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / 2.0**53
    eligible = df.filter("doc_id IS NOT NULL").withColumn("lot", sample_key)
    # Prefilter hashes that are far too high to be sampled, to bound the size of the sort.
    threshold = (1.2 * max_rows + 100) / max(eligible.count(), 1)
    lowest_keys = (
        eligible.select("lot")
        .filter(col("lot") < threshold)
        .orderBy("lot")
        .limit(max_rows + 1)
        .collect()
    )
    return eligible.filter(
        col("lot") < (lowest_keys[-1].lot if len(lowest_keys) > max_rows else threshold)
    )

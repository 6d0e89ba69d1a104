"""A prefilter for deduplication, so that only candidate duplicates need an exact comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from sessionlens.plans.bloom import BloomFilter
from sessionlens.plans.reuse import materialize_counted, release


class DuplicateKeyFilter:
    """A Bloom filter over the ``key`` values that occur more than once in ``rows``, treating nulls as equal.

    Only a 64-bit hash of each key is shuffled, regardless of key width. Hash collisions can cause false positives
    but never false negatives. Probed DataFrames are not shuffled.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        self._hash = xxhash64(
            *(col(name).cast(rows.schema[name].dataType) for name in key)
        )
        hash_counts = rows.groupBy(self._hash.alias("_hash")).count()
        duplicate_hashes, count = materialize_counted(
            hash_counts.filter("count > 1").select("_hash")
        )
        self._bloom = BloomFilter(duplicate_hashes, ["_hash"], count)
        release(duplicate_hashes)

    def suspects(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a duplicate key, plus any false positives.

        Rows with the same key are either all included or all excluded.
        """
        return self._bloom.probably_in(rows.withColumn("_hash", self._hash)).drop(
            "_hash"
        )

    def singles(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not duplicated, the complement of ``suspects``."""
        return self._bloom.surely_not_in(rows.withColumn("_hash", self._hash)).drop(
            "_hash"
        )

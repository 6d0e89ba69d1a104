"""A size-bounded Bloom filter, built and probed using only SQL functions.

This is a split-block filter: each key hashes to a block of eight words and sets one bit per word. Blocks are stored
as rows of a small table, so a probe is a single broadcast join lookup within the scan's generated code.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64

from sessionlens.plans.reuse import materialize

# 32 keys per 512-bit block gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# Caps the filter at 32 MiB. Beyond 16 million keys false positives increase, but there are no false negatives.
MAX_BLOCKS = 1 << 19

_MASKS = [
    f"shiftleft(1L, int(shiftright(_bits, {6 * word}) & 63))" for word in range(8)
]


class BloomFilter:
    """A Bloom filter over the ``key`` columns of ``keys``, sized for ``count`` rows.

    Probed DataFrames must have the same key types and are never shuffled.
    """

    def __init__(
        self,
        keys: DataFrame,
        key: Sequence[str],
        count: int,
        max_blocks: int = MAX_BLOCKS,
    ):
        key_hash = xxhash64(*key)
        num_blocks = min(1 + count // KEYS_PER_BLOCK, max_blocks)
        self._types = keys.select(*key).dtypes
        self._place = {
            "_block": pmod(key_hash, lit(num_blocks)),
            "_bits": xxhash64(key_hash),
        }
        self._filled = materialize(
            keys.withColumns(self._place)
            .groupBy(col("_block").alias("_filled"))
            .agg(
                *(
                    expr(f"bit_or({mask}) AS _word{word}")
                    for word, mask in enumerate(_MASKS)
                )
            )
        )

    def probably_in(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._probe(df, "left_semi")

    def surely_not_in(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely absent, the complement of ``probably_in``."""
        return self._probe(df, "left_anti")

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        if not set(self._types) <= set(df.dtypes):
            raise TypeError(
                f"Equal values of different types hash differently; the rows need {self._types}."
            )
        is_hit = " AND ".join(
            [
                "_block = _filled",
                *(f"_word{word} & {mask} <> 0" for word, mask in enumerate(_MASKS)),
            ]
        )
        return (
            df.withColumns(self._place)
            .join(broadcast(self._filled), expr(is_hit), how)
            .drop(*self._place)
        )

"""Heavy-hitter detection that uses observed metrics to avoid an extra scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, call_function, expr, lit, when, xxhash64

# Sketch capacity, enough to find every key that accounts for more than about four rows per million.
TRACKED_KEYS = 1_000_000
MAX_HEAVY_KEYS = 100_000
# Expected sample count for a key at the limit. Sampling keeps each task's sketch much smaller than its input.
_SAMPLES_PER_HEAVY_KEY = 200


class HeavyKeys:
    """A frequent-items sketch of the keys that have more than about ``limit`` rows.

    Counts are estimated from a sample. Use them only to distribute work, never for logic that affects results.
    """

    def __init__(self, keys: Sequence[str], limit: int):
        self._key = f"xxhash64({', '.join(keys)})"
        self._limit = limit
        self._stride = max(1, limit // _SAMPLES_PER_HEAVY_KEY)
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with an observation attached.

        The first action on the result, or on a DataFrame derived from it, populates the sketch.
        """
        is_sampled = xxhash64(*df.columns) % self._stride == 0
        sampled_key = when(is_sampled, expr(self._key))
        sketch = call_function(
            "approx_top_k", sampled_key, lit(MAX_HEAVY_KEYS), lit(TRACKED_KEYS)
        )
        # Only the heavy keys are returned from the JVM, serialized as a single string.
        heavy_keys = F.filter(
            sketch, lambda entry: entry["count"] * self._stride > self._limit
        )["item"]
        return df.observe(
            self._observation,
            array_join(heavy_keys.cast("array<string>"), "L, ").alias("heavy"),
        )

    def is_heavy(self) -> Column:
        """Return a predicate that matches heavy keys. Call only after an action on the result of ``watch``."""
        heavy_keys = self._observation.get["heavy"]
        return expr(f"{self._key} IN ({heavy_keys}L)") if heavy_keys else lit(False)

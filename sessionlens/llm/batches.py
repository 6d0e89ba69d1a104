"""Split Arrow batches into chunks that NumPy can process in bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 1 << 19


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of rows with about ``chunk_bytes`` of ``text`` each. A single text is never split."""
    for batch in batches:
        for start, end in _chunk_bounds(batch["text"], chunk_bytes):
            yield batch[start:end]


def text_udf(
    func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to one chunk of texts at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(to_utf8_bytes(texts[start:end]))
                for start, end in _chunk_bounds(texts, CHUNK_BYTES)
            ]
        )

    return arrow_udf(apply_in_chunks, return_type)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def chunk_bounds(
    sizes: np.ndarray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` ranges of consecutive rows whose sizes sum to about ``chunk_bytes``."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
    return pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)])


def _chunk_bounds(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    return chunk_bounds(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)

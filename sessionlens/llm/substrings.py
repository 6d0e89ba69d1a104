"""Substring deduplication: remove passages found in an earlier document, using seed-and-extend matching.

1. Seed. Winnowing selects the short n-gram with the lowest hash in every window of ``min_words`` words as its anchor.
   Identical windows select identical anchors, so no duplicate is missed while only a fraction of positions is shuffled.
2. Extend. Every later occurrence of an anchor is joined to its first occurrence in the corpus, and the match is
   extended word by word in both directions, up to the range covered by the neighbouring anchors. The number of pairs
   is therefore linear, not quadratic, in the number of documents that share a passage. An exact duplicate of an
   earlier text matches in full, so its seeds are not extended.
3. Complete. An occurrence that diverges from the first one may still match another occurrence. These unmatched
   extensions are compared with each other by hash, which makes the result exact.
4. Remove. Matches of at least ``min_words`` words are merged into maximal spans and removed from the text.

Anchors are compared by 64-bit hashes and their context words by 32-bit hashes.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from sessionlens.llm.batches import Batches, text_chunks, to_utf8_bytes
from sessionlens.llm.sequences import (
    MULTIPLIER,
    RollingHash,
    Sequences,
    coverage_mask,
    hash_words,
    run_starts,
    scope_hashes,
)
from sessionlens.plans.unions import union_by_name

# Anchors are pre-aggregated in chunks of this size, so a hot key's partition receives only one row per chunk.
_ANCHOR_CHUNK_BYTES = 1 << 22
_WORD_AND_SPACE = re.compile(rb"\S+\s*")

_CONTEXT_SCHEMA = (
    "anchor bigint, doc_id bigint, text_crc bigint, position int, context binary"
)
_MATCH_SCHEMA = "anchor bigint, extension bigint, doc_id bigint, text_crc bigint, start int, end int, is_later boolean"
_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, repeats array<struct<start: int, end: int>>"
_REPEATS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


@dataclass(frozen=True)
class WinnowingSettings:
    """Winnowing parameters.

    Longer anchors match less often by chance but are selected more densely. Anchor length never changes the result.
    """

    min_words: int = 13
    anchor_words: int = 6

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words < self.min_words:
            raise ValueError("anchor_words must be at least 1 and less than min_words.")

    @property
    def reach(self) -> int:
        """The number of words in a window, excluding its anchor."""
        return self.min_words - self.anchor_words


class _Anchors(NamedTuple):
    """Each anchor's hash, row index, position in the flattened word array, and left and right window extents."""

    hashes: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    left: np.ndarray
    right: np.ndarray


def remove_repeats(
    documents: DataFrame, settings: WinnowingSettings = WinnowingSettings()
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also appears in a document with a lower id.

    Returns, per row, ``doc_id``, the remaining ``text``, ``n_words`` before removal, ``n_removed`` and the maximal
    ``repeats`` as zero-based, end-exclusive word spans. Duplicates are detected in the input, not in the remaining text.
    Words are split on ASCII whitespace and compared without normalization. Retained words keep their trailing whitespace.

    Null, blank and short texts are returned unchanged, and long texts are never truncated. Rows with the same id are
    not deduplicated against each other, and rows with a null id are excluded from matching. Other columns are
    ignored. Empty input gives empty output.
    """
    df = documents.select(col("doc_id").cast("bigint"), "text")
    # All downstream uses of the text derive from this one join, so Spark shuffles the text only once.
    texts_df = df.filter("doc_id IS NOT NULL")
    later_seeds = F.filter("seeds", lambda seed: ~seed["is_first"])["anchor"]
    seeded_df = (
        texts_df.join(_find_shared_anchors(texts_df, settings), "doc_id", "left")
        .withColumn(
            "is_copy", size(array_except(_text_anchors(), later_seeds)).eqNullSafe(0)
        )
        .withColumn("seeds", when(~col("is_copy"), col("seeds")))
    )
    first_contexts_df = seeded_df.mapInArrow(
        partial(_extract_contexts, settings=settings, of_firsts=True), _CONTEXT_SCHEMA
    )
    matches_df = (
        seeded_df.mapInArrow(
            partial(_extract_contexts, settings=settings, of_firsts=False),
            _CONTEXT_SCHEMA,
        )
        .join(
            first_contexts_df.selectExpr(
                "anchor", "doc_id AS first_id", "context AS first_context"
            ),
            "anchor",
        )
        .mapInArrow(partial(_extend_matches, settings=settings), _MATCH_SCHEMA)
        .withColumn(
            "is_later", _is_later_occurrence(_salted_key_window("extension", "anchor"))
        )
        .filter("is_later")
        .groupBy("doc_id")
        .agg(collect_list(struct("text_crc", "start", "end")).alias("matches"))
    )
    with_matches_df = seeded_df.drop("seeds").join(matches_df, "doc_id", "left")
    # Rows with a null id bypass the joins, where they would all land in one task and cause skew.
    null_matches = lit(None).cast(with_matches_df.schema["matches"].dataType)
    null_id_df = df.filter("doc_id IS NULL").withColumns(
        {"is_copy": lit(False), "matches": null_matches}
    )
    # A union before the removal would leave an alias in one branch of the plan, making Spark shuffle the text again.
    return union_by_name(
        part_df.mapInArrow(_remove_matches_from_batches, _RESULT_SCHEMA)
        for part_df in (with_matches_df, null_id_df)
    )


def _text_anchors() -> Column:
    """Return two hashes of the full text, which are joined like regular anchors to detect exact duplicates."""
    return array(xxhash64("text"), xxhash64(lit(1), "text"))


def _find_shared_anchors(texts_df: DataFrame, settings: WinnowingSettings) -> DataFrame:
    """Return the anchors each document shares with others, flagging those that first occur in that document."""
    anchor_window = _salted_key_window("anchor")
    return (
        texts_df.withColumn("text_anchors", _text_anchors())
        .mapInArrow(
            partial(_anchor_rows, settings=settings),
            "anchor bigint, doc_id bigint, stands_for int",
        )
        .withColumn("is_later", col("stands_for") == 0)
        .withColumns(
            {
                "is_first": ~_is_later_occurrence(anchor_window),
                "holders": F.sum("stands_for").over(anchor_window),
            }
        )
        .filter("holders > 1 OR NOT is_first")
        .groupBy("doc_id")
        .agg(collect_list(struct("anchor", "is_first")).alias("seeds"))
    )


def _salted_key_window(*key_cols: str) -> WindowSpec:
    """Partition by key, salting known later occurrences with ``doc_id`` since they need no further comparison."""
    return Window.partitionBy(*key_cols, when(col("is_later"), col("doc_id")))


def _is_later_occurrence(window: WindowSpec) -> Column:
    return col("is_later") | (col("doc_id") > F.min("doc_id").over(window))


def _winnow(words: Sequences, settings: WinnowingSettings) -> _Anchors:
    ngram_hashes = RollingHash(words.values).windows(settings.anchor_words)
    starts = words.window_starts(settings.min_words).values
    num_windows = max(len(ngram_hashes) - settings.reach, 0)
    min_hashes = ngram_hashes[:num_windows].copy()
    offsets = np.zeros(num_windows, np.int32)
    for offset in range(1, settings.reach + 1):
        candidate_hashes = ngram_hashes[offset : offset + num_windows]
        np.putmask(offsets, candidate_hashes < min_hashes, offset)
        np.minimum(min_hashes, candidate_hashes, out=min_hashes)
    selected_positions = starts + offsets[starts]
    is_run_start = run_starts(selected_positions)
    is_run_end = np.roll(is_run_start, -1)
    positions = selected_positions[is_run_start]
    rows = np.searchsorted(words.bounds, positions, side="right") - 1
    return _Anchors(
        ngram_hashes[positions],
        rows,
        positions,
        positions - starts[is_run_start],
        starts[is_run_end] + settings.reach - positions,
    )


def _anchor_rows(
    batches: Batches, settings: WinnowingSettings
) -> Iterator[pa.RecordBatch]:
    """Yield one row per anchor and document. In each chunk, an anchor's lowest id carries its document count."""
    for chunk in text_chunks(batches, _ANCHOR_CHUNK_BYTES):
        anchors = _winnow(hash_words(to_utf8_bytes(chunk["text"])), settings)
        rows_with_anchors = anchors.rows[run_starts(anchors.rows)]
        text_hashes = chunk["text_anchors"].take(rows_with_anchors).flatten().to_numpy()
        hashes = np.concatenate([anchors.hashes.view(np.int64), text_hashes])
        ids = chunk["doc_id"].to_numpy()[
            np.concatenate([anchors.rows, rows_with_anchors.repeat(2)])
        ]
        order = np.lexsort((ids, hashes))
        order = order[run_starts(hashes[order], ids[order])]
        group_starts = np.flatnonzero(run_starts(hashes[order]))
        doc_counts = np.zeros(len(hashes), np.int32)
        doc_counts[order[group_starts]] = np.diff(group_starts, append=len(order))
        # Rows compress better in document order.
        order.sort()
        yield pa.record_batch(
            {
                "anchor": hashes[order],
                "doc_id": ids[order],
                "stands_for": doc_counts[order],
            }
        )


def _extract_contexts(
    batches: Batches, settings: WinnowingSettings, of_firsts: bool
) -> Iterator[pa.RecordBatch]:
    """Yield occurrences of shared anchors with the hashes of their context words, padded with zeros.

    Yields each anchor's first occurrence if ``of_firsts`` is true, and all other occurrences otherwise.
    """
    offsets = np.arange(settings.reach)
    for chunk in text_chunks(
        batch.filter(batch["seeds"].is_valid()) for batch in batches
    ):
        texts, seeds = to_utf8_bytes(chunk["text"]), chunk["seeds"].flatten()
        words = hash_words(texts)
        anchors = _winnow(words, settings)
        anchor_keys = scope_hashes(anchors.hashes, anchors.rows)
        seed_rows = np.repeat(
            np.arange(len(chunk)), chunk["seeds"].value_lengths().to_numpy()
        )
        seed_keys = scope_hashes(
            seeds.field("anchor").to_numpy().view(np.uint64), seed_rows
        )

        occurrences = np.flatnonzero(np.isin(anchor_keys, seed_keys))
        distinct_keys, first_indices = np.unique(
            anchor_keys[occurrences], return_index=True
        )
        is_first = np.zeros(len(occurrences), bool)
        is_first[first_indices] = np.isin(
            distinct_keys,
            seed_keys[seeds.field("is_first").to_numpy(zero_copy_only=False)],
        )
        hashes, rows, positions, left, right = (
            field[occurrences[is_first == of_firsts]] for field in anchors
        )

        context_positions = positions[:, None] + np.concatenate(
            [offsets - settings.reach, offsets + settings.anchor_words]
        )
        in_window = np.hstack([offsets[::-1] < left[:, None], offsets < right[:, None]])
        context = (
            np.maximum(
                words.values.take(context_positions, mode="clip").astype(np.uint32), 1
            )
            * in_window
        )
        yield pa.record_batch(
            {
                "anchor": hashes.view(np.int64),
                "doc_id": chunk["doc_id"].take(rows),
                "text_crc": np.array([crc32(text) for text in texts], np.int64)[rows],
                "position": (positions - words.bounds[rows]).astype(np.int32),
                "context": _to_binary(context),
            }
        )


def _extend_matches(
    batches: Batches, settings: WinnowingSettings
) -> Iterator[pa.RecordBatch]:
    """Yield matches of at least ``min_words`` words against the first occurrence, then the unmatched extensions."""
    context_size = settings.reach
    left_lengths = np.arange(context_size + 1)

    def get_extension_lengths(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        outward_masks = (mask[:, context_size - 1 :: -1], mask[:, context_size:])
        return tuple(
            np.logical_and.accumulate(side, axis=1).sum(axis=1)
            for side in outward_masks
        )

    def get_window_mask(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left_lengths <= left[:, None]) & (
            context_size - left_lengths <= right[:, None]
        )

    for batch in filter(len, batches):
        context = _from_binary(batch["context"], 2 * context_size)
        first_context = _from_binary(batch["first_context"], 2 * context_size)
        ids = batch["doc_id"].to_numpy()
        left, right = get_extension_lengths((context == first_context) & (context != 0))
        match_rows = np.flatnonzero(
            (left + right >= context_size) & (ids > batch["first_id"].to_numpy())
        )
        zero_hashes = np.zeros(len(match_rows), np.uint64)
        all_later = np.ones(len(match_rows), bool)
        yield _build_match_batch(
            batch.take(match_rows),
            left[match_rows],
            right[match_rows],
            zero_hashes,
            all_later,
            settings,
        )

        seed_rows, left = np.nonzero(
            get_window_mask(*get_extension_lengths(context != 0))
            & ~get_window_mask(left, right)
        )
        extension_hashes = scope_hashes(
            batch["anchor"].to_numpy().view(np.uint64)[seed_rows], left
        )
        for offset in range(context_size):
            extension_hashes = (
                extension_hashes
                ^ (extension_hashes >> np.uint64(32))
                ^ context[seed_rows, context_size - left + offset]
            ) * MULTIPLIER
        is_later = _exceeds_group_min(extension_hashes, ids[seed_rows])
        yield _build_match_batch(
            batch.take(seed_rows),
            left,
            context_size - left,
            extension_hashes,
            is_later,
            settings,
        )


def _exceeds_group_min(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    groups = np.unique(keys, return_inverse=True)[1]
    min_ids = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, ids)
    return ids > min_ids[groups]


def _build_match_batch(
    seeds: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
    extension_hashes: np.ndarray,
    is_later: np.ndarray,
    settings: WinnowingSettings,
) -> pa.RecordBatch:
    positions = seeds["position"].to_numpy()
    return pa.record_batch(
        {
            # Confirmed duplicates no longer need a key, so zero it to reduce the shuffle size.
            "anchor": seeds["anchor"].to_numpy() * ~is_later,
            "extension": extension_hashes.view(np.int64) * ~is_later,
            "doc_id": seeds["doc_id"],
            "text_crc": seeds["text_crc"],
            "start": (positions - left).astype(np.int32),
            "end": (positions + settings.anchor_words + right).astype(np.int32),
            "is_later": is_later,
        }
    )


def _remove_matches_from_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in filter(len, text_chunks(batches)):
        matches = chunk["matches"].flatten()
        spans = np.column_stack(
            [matches.field(name).to_numpy() for name in ("text_crc", "start", "end")]
        )
        spans_per_row = np.split(
            spans,
            np.cumsum(chunk["matches"].value_lengths().fill_null(0).to_numpy())[:-1],
        )
        texts, word_counts, removed_counts, repeats = zip(
            *map(
                _remove_matches_from_text,
                to_utf8_bytes(chunk["text"]),
                spans_per_row,
                chunk["is_copy"].to_pylist(),
            )
        )
        is_null = chunk["text"].is_null().to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pa.array(texts, pa.binary(), mask=is_null).view(pa.string()),
                "n_words": pa.array(word_counts, pa.int64()),
                "n_removed": pa.array(removed_counts, pa.int64()),
                "repeats": pa.array(repeats, _REPEATS_TYPE),
            }
        )


def _remove_matches_from_text(
    text: bytes, matches: np.ndarray, is_copy: bool
) -> tuple[bytes, int, int, list[tuple[int, int]]]:
    """Return the remaining text, the original word count, the removed word count and the maximal removed spans."""
    if not len(matches) and not is_copy:
        return text, len(text.split()), 0, []
    words = _WORD_AND_SPACE.findall(text)
    _, starts, ends = matches[matches[:, 0] == crc32(text)].T
    is_removed = coverage_mask(starts, ends, len(words)) | is_copy
    boundaries = np.flatnonzero(
        np.diff(is_removed, prepend=False, append=False)
    ).tolist()
    remaining_text = text[: len(text) - len(text.lstrip())] + b"".join(
        compress(words, (~is_removed).tolist())
    )
    return (
        remaining_text,
        len(words),
        int(is_removed.sum()),
        list(zip(boundaries[::2], boundaries[1::2])),
    )


def _to_binary(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def _from_binary(rows: pa.Array, width: int) -> np.ndarray:
    fixed_size = rows.cast(pa.binary(4 * width))
    return np.frombuffer(
        fixed_size.buffers()[1],
        np.uint32,
        len(rows) * width,
        4 * width * fixed_size.offset,
    ).reshape(-1, width)

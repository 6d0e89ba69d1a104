"""Compute exact counts of the frequent phrases in a corpus without materializing rare phrases as strings.

1. Split the texts into single-language blocks with a bounded number of words.
2. Compute a Rabin-Karp fingerprint for every n-gram from prefix hashes. Pre-aggregate identical phrases within a
   block into one entry: a fingerprint, a count and a pointer to one occurrence.
3. Shuffle to sum the counts per fingerprint, and send the pointers of frequent fingerprints back to their blocks.
4. Read those phrases from the block's text and pack them into one row per shuffle partition.
5. Shuffle again to recount by phrase text, and only then emit one row per frequent phrase. A hash collision can
   therefore only cause an unnecessary lookup; it never merges or drops phrases.

Since collisions do not affect correctness, fingerprints are short: a bucket id and a slot within that bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id
from xxhash import xxh3_64_intdigest

from sessionlens.llm.batches import Batches, text_chunks, to_utf8_bytes
from sessionlens.llm.columns import shuffle_partitions
from sessionlens.llm.sequences import RollingHash, concat_ranges, run_starts
from sessionlens.plans.reuse import materialize, materialize_measured, release

UNKNOWN_LANGUAGE = "und"
# Phrase delimiters: a phrase never spans these punctuation marks or line breaks.
BREAKS = b".,;:!?\n\v\f\r"

# Bit width of an entry's slot and of its pointer. Both are packed together into five bytes.
_FIELD_BITS = 20
_FIELD = 1 << _FIELD_BITS
_ENTRY_BYTES = 5
_MAX_BUCKETS = 1 << (63 - 2 * _FIELD_BITS)
_PLAIN = (
    bytes(range(256))
    .lower()
    .translate(bytes.maketrans(BREAKS + b"\t", b"\n" * len(BREAKS) + b" "))
)
_ENTRY_ROWS = "bucket bigint, length int, block bigint, entries binary, counts binary"
_PHRASE_ROWS = "lang binary, phrase binary, length int, count bigint"
_PHRASES_PER_SUM = 1 << 18


@dataclass(frozen=True)
class CountingSettings:
    """Counting parameters. A phrase of up to ``max_words`` words is frequent if it occurs at least ``min_count`` times.

    The block size, bucket size and ``slots`` per bucket affect only performance, never the result.
    """

    min_count: int = 30
    max_words: int = 4
    block_words: int = _FIELD
    bucket_words: int = _FIELD // 2
    slots: int = _FIELD

    def __post_init__(self) -> None:
        if (
            min(
                self.min_count,
                self.max_words,
                self.block_words,
                self.bucket_words,
                self.slots,
            )
            < 1
        ):
            raise ValueError("All settings must be positive.")
        if max(self.block_words, self.slots) > _FIELD:
            raise ValueError(f"block_words and slots must be at most {_FIELD}.")


class PhraseCounts(NamedTuple):
    """``frequent`` has ``lang``, ``phrase``, ``length`` and ``count``; ``totals`` has ``lang`` and ``words``."""

    frequent: DataFrame
    totals: DataFrame


def count_phrases(
    documents: DataFrame, settings: CountingSettings = CountingSettings()
) -> PhraseCounts:
    """Count the frequent words and phrases per ``lang``, including overlapping occurrences.

    ASCII letters are lowercased. Words are split on spaces and tabs, and joined with a single space in ``phrase``. A
    null ``text`` is treated as empty and a null ``lang`` as ``und``. Ids and other columns are ignored, so rows are
    not deduplicated. Very long texts are split across blocks without losing phrases at the boundaries. Empty input
    returns an empty result.
    """
    texts = documents.select(
        coalesce("lang", lit(UNKNOWN_LANGUAGE)).cast("binary").alias("lang"), "text"
    )
    raw_blocks = texts.mapInArrow(
        partial(_split_into_blocks, settings=settings),
        "lang binary, words int, size bigint, text binary",
    )
    blocks, metrics = materialize_measured(
        raw_blocks.withColumn("block", monotonically_increasing_id()), n=F.sum("words")
    )
    num_buckets = min(1 + (metrics["n"] or 0) // settings.bucket_words, _MAX_BUCKETS)

    num_partitions = shuffle_partitions(documents)
    pointers = (
        blocks.mapInArrow(
            partial(_fingerprint_blocks, buckets=num_buckets, settings=settings),
            _ENTRY_ROWS,
        )
        .repartition(num_partitions, "bucket", "length")
        .sortWithinPartitions("bucket", "length")
        .mapInArrow(partial(_frequent_entries, settings=settings), _ENTRY_ROWS)
    )

    def resolve_pointers(block: pa.Table, block_pointers: pa.Table) -> pa.Table:
        return _read_phrases(block.to_pylist()[0], block_pointers, num_partitions)

    frequent = materialize(
        blocks.groupBy("block")
        .cogroup(pointers.groupBy("block"))
        .applyInArrow(
            resolve_pointers,
            "lang binary, share bigint, phrases binary, counts array<int>",
        )
        .repartition(num_partitions, "lang", "share")
        .sortWithinPartitions("lang", "share")
        .mapInArrow(partial(_frequent_phrases, settings=settings), _PHRASE_ROWS)
        .withColumns({name: col(name).cast("string") for name in ("lang", "phrase")})
    )
    totals = materialize(
        blocks.groupBy(col("lang").cast("string").alias("lang")).agg(
            F.sum("words").alias("words")
        )
    )
    release(blocks)
    return PhraseCounts(frequent, totals)


class _Words:
    """Word boundaries in normalized text, where every phrase delimiter has been replaced with a newline."""

    def __init__(self, text: bytes):
        self._bytes = np.frombuffer(text, np.uint8)
        self._in_word = (self._bytes != ord(" ")) & (self._bytes != ord("\n"))
        self.starts, self.ends = (
            np.flatnonzero(np.diff(self._in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )

    @classmethod
    def of_block(cls, block: dict) -> "_Words":
        return cls(pa.decompress(block["text"], block["size"], "zstd", asbytes=True))

    def spellings(self) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(self._bytes[self._in_word]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def pieces(self) -> np.ndarray:
        """Return each word's segment id: the number of phrase delimiters before it."""
        return np.searchsorted(
            np.flatnonzero(self._bytes == ord("\n")), self.starts
        ).astype(np.int32)


class _Entries(NamedTuple):
    """Parallel arrays: a phrase of ``length`` words occurs ``count`` times in a ``block``, once at ``position``."""

    bucket: np.ndarray
    length: np.ndarray
    block: np.ndarray
    slot: np.ndarray
    position: np.ndarray
    count: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Entries":
        return _Entries(*(field[indexer] for field in self))

    def pack(self) -> pa.RecordBatch:
        """Serialize each run of equal (bucket, length, block) into one row to avoid per-entry row overhead."""
        group_starts = np.flatnonzero(run_starts(self.bucket, self.length, self.block))
        offsets = np.append(group_starts, len(self.block)).astype(np.int32)

        def pack_integers(values: np.ndarray, byte_width: int) -> pa.Array:
            low_bytes = (
                values.astype("<i8")
                .view(np.uint8)
                .reshape(-1, 8)[:, :byte_width]
                .ravel()
            )
            buffers = [
                None,
                pa.py_buffer(byte_width * offsets),
                pa.py_buffer(low_bytes),
            ]
            return pa.Array.from_buffers(pa.binary(), len(group_starts), buffers)

        return pa.record_batch(
            {
                "bucket": self.bucket[group_starts],
                "length": self.length[group_starts].astype(np.int32),
                "block": self.block[group_starts],
                "entries": pack_integers(
                    self.slot << _FIELD_BITS | self.position, _ENTRY_BYTES
                ),
                "counts": pack_integers(self.count, 4),
            }
        )

    @classmethod
    def unpack(cls, rows: pa.RecordBatch | pa.Table) -> "_Entries":
        counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<i4").astype(
            np.int64
        )
        padded = np.zeros((len(counts), 8), np.uint8)
        packed = np.frombuffer(b"".join(rows["entries"].to_pylist()), np.uint8)
        padded[:, :_ENTRY_BYTES] = packed.reshape(-1, _ENTRY_BYTES)
        entries = padded.view("<i8").ravel()
        entries_per_row = pc.binary_length(rows["counts"]).to_numpy() // 4
        keys = (
            np.repeat(rows[name].to_numpy(), entries_per_row)
            for name in ("bucket", "length", "block")
        )
        return cls(*keys, entries >> _FIELD_BITS, entries % _FIELD, counts)


def _split_into_blocks(
    batches: Batches, settings: CountingSettings
) -> Iterator[pa.RecordBatch]:
    """Split texts into overlapping blocks.

    Phrases start within a block's first ``words`` words and may end in the overlap that follows.
    """
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for chunk in text_chunks(
                [batch.filter(pc.equal(batch["lang"], lang))], 5 * settings.block_words
            ):
                text = b"\n".join(to_utf8_bytes(chunk["text"])).translate(_PLAIN)
                words = _Words(text)
                for start in range(0, len(words.starts), settings.block_words):
                    ends = words.ends[
                        start : start + settings.block_words + settings.max_words - 1
                    ]
                    block_text = text[words.starts[start] : ends[-1]]
                    yield pa.record_batch(
                        {
                            "lang": [lang.as_py()],
                            "words": np.int32([min(len(ends), settings.block_words)]),
                            "size": [len(block_text)],
                            "text": [pa.compress(block_text, "zstd", asbytes=True)],
                        }
                    )


def _fingerprint_blocks(
    batches: Batches, buckets: int, settings: CountingSettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from _fingerprint_block(
                batch.slice(row_index, 1).to_pylist()[0], buckets, settings
            )


def _fingerprint_block(
    block: dict, buckets: int, settings: CountingSettings
) -> Iterator[pa.RecordBatch]:
    words = _Words.of_block(block)
    segment_ids = words.pieces()
    encoded = words.spellings().dictionary_encode()
    del words
    word_ids = encoded.indices.to_numpy()
    hash_word = partial(xxh3_64_intdigest, seed=xxh3_64_intdigest(block["lang"]))
    hashes = RollingHash(
        np.fromiter(map(hash_word, encoded.dictionary.to_pylist()), np.uint64)[word_ids]
    )

    def count_ngrams(length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a bit-packed (fingerprint, position of one occurrence) value and a count for each n-gram."""
        starts = np.flatnonzero(
            (segment_ids[length - 1 :] == segment_ids[: len(segment_ids) - length + 1])[
                : block["words"]
            ]
        )
        packed = (
            hashes.windows(length)[starts] % np.uint64(buckets * settings.slots)
        ).view(np.int64)
        packed = np.sort(packed << _FIELD_BITS | starts)
        starts = packed % _FIELD
        # Compare adjacent n-grams by word id, so each entry represents a single phrase even if fingerprints collide.
        group_starts = np.flatnonzero(
            run_starts(*(word_ids[offset:][starts] for offset in range(length)))
        )
        return packed[group_starts], np.diff(group_starts, append=len(packed))

    def build_entries(length: int) -> _Entries:
        packed, counts = count_ngrams(length)
        bucket, slot = np.divmod(packed >> _FIELD_BITS, settings.slots)
        constant_fields = (
            np.broadcast_to(value, len(packed)) for value in (length, block["block"])
        )
        return _Entries(bucket, *constant_fields, slot, packed % _FIELD, counts)

    for length in range(1, min(settings.max_words, len(word_ids)) + 1):
        yield build_entries(length).pack()


def _frequent_entries(
    batches: Batches, settings: CountingSettings
) -> Iterator[pa.RecordBatch]:
    """Yield the entries whose slot has a total count of at least ``min_count``.

    Entries are emitted as soon as their slot reaches the threshold, so each slot buffers fewer than ``min_count``
    entries, however frequent its phrase is.
    """

    def split_batches_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_starts = np.flatnonzero(
                run_starts(batch["bucket"].to_numpy(), batch["length"].to_numpy())
            ).tolist()
            yield from (
                batch[start:end] for start, end in pairwise([*group_starts, len(batch)])
            )

    for _, bucket_batches in groupby(
        split_batches_by_key(), lambda batch: (batch["bucket"][0], batch["length"][0])
    ):
        totals = np.zeros(settings.slots, np.int64)
        pending = []
        for entries in map(_Entries.unpack, bucket_batches):
            np.add.at(totals, entries.slot, entries.count)
            entries = _Entries(*map(np.concatenate, zip(*pending, entries)))
            is_frequent = totals[entries.slot] >= settings.min_count
            yield entries.take(is_frequent)._replace(slot=0).pack()
            pending = [entries.take(~is_frequent)]


def _read_phrases(block: dict, pointers: pa.Table, shares: int) -> pa.Table:
    """Resolve pointers to newline-delimited phrases, with one row per shard of buckets (``share``).

    Identical phrases always map to the same shard.
    """
    entries = _Entries.unpack(pointers)
    entries = entries.take(np.argsort(entries.bucket % shares, kind="stable"))
    shard_ids = entries.bucket % shares
    shard_offsets = np.append(np.flatnonzero(run_starts(shard_ids)), len(shard_ids))

    def join_strings(
        values: pa.Array, offsets: np.ndarray, separator: bytes
    ) -> pa.Array:
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, values),
            pa.scalar(separator, pa.large_binary()),
        )

    words = (
        _Words.of_block(block)
        .spellings()
        .take(concat_ranges(entries.position, entries.length))
    )
    phrases = join_strings(
        words, np.concatenate([[0], np.cumsum(entries.length)]), b" "
    )
    return pa.table(
        {
            "lang": pa.repeat(block["lang"], len(shard_offsets) - 1),
            "share": shard_ids[shard_offsets[:-1]],
            "phrases": join_strings(phrases, shard_offsets, b"\n").cast(pa.binary()),
            "counts": pa.ListArray.from_arrays(
                shard_offsets.astype(np.int32), entries.count.astype(np.int32)
            ),
        }
    )


def _frequent_phrases(
    batches: Batches, settings: CountingSettings
) -> Iterator[pa.RecordBatch]:
    """Yield the phrases that reach ``min_count``, aggregating incrementally, one language and shard at a time."""

    def sum_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("phrase", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return pa.table({"phrase": sums["phrase"], "count": sums["count_sum"]})

    rows = (row for batch in batches for row in zip(*batch.columns))
    for (lang, _), shard_rows in groupby(rows, lambda row: row[:2]):
        partial_counts, num_pending = [], 0
        for *_, phrases, counts in shard_rows:
            lines = pc.split_pattern(phrases, b"\n").values
            partial_counts.append(
                pa.table({"phrase": lines, "count": counts.values.cast(pa.int64())})
            )
            if (num_pending := num_pending + len(lines)) > max(
                _PHRASES_PER_SUM, len(partial_counts[0])
            ):
                partial_counts = [sum_counts(partial_counts)]
                num_pending = 0
        totals = sum_counts(partial_counts)
        for frequent in totals.filter(
            pc.greater_equal(totals["count"], settings.min_count)
        ).to_batches():
            lengths = pc.add(pc.count_substring(frequent["phrase"], b" "), 1).cast(
                pa.int32()
            )
            columns = [
                pa.repeat(lang, len(frequent)),
                frequent["phrase"],
                lengths,
                frequent["count"],
            ]
            yield pa.record_batch(columns, ["lang", "phrase", "length", "count"])

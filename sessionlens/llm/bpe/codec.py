"""Encode text columns to token ids and decode them back. Each is a single pass over Arrow batches, with no shuffle."""

import re
from array import array
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from sessionlens.llm.batches import Batches, chunk_bounds, to_utf8_bytes
from sessionlens.llm.bpe.backtracking import BacktrackingEncoder
from sessionlens.llm.bpe.pieces import character_classes, piece_bounds
from sessionlens.llm.bpe.vocabulary import Vocabulary
from sessionlens.llm.sequences import coverage_mask, concat_ranges

# Each task caches the token ids of encoded pieces and clears the cache when it exceeds roughly this size.
MAX_CACHE_BYTES = 1 << 26
_CACHE_ENTRY_BYTES = 128
_CHUNK_SIZE = 1 << 20


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, specials_as_text: bool = False
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding or replacing the ``ids`` column and keeping all other columns.

    Special token strings map to their special ids unless ``specials_as_text`` is set; special tokens are never
    inserted. Null and empty texts produce no ids, and invalid UTF-8 is read as U+FFFD. Rows are encoded independently,
    regardless of document ids or duplicates, and runtime is linear even for very long texts without whitespace.
    Empty input produces an empty result.
    """
    return _apply_conversions(
        documents, _build_encode_conversion(vocabulary, specials_as_text)
    )


def decode_ids(
    rows: DataFrame, vocabulary: Vocabulary, skip_specials: bool = False
) -> DataFrame:
    """Decode ``ids``, adding or replacing the ``text`` column and keeping all other columns.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD. Rows
    are decoded independently and without truncation. Empty input produces an empty result.
    """
    return _apply_conversions(rows, _build_decode_conversion(vocabulary, skip_specials))


def round_trip(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode_texts`` followed by ``decode_ids``, using one Python worker per task instead of two."""
    return _apply_conversions(
        documents,
        _build_encode_conversion(vocabulary, False),
        _build_decode_conversion(vocabulary, False),
    )


class _Conversion(NamedTuple):
    """A conversion from column ``source`` to ``target``. ``prepare`` builds the chunk converter once per task."""

    source: str
    target: str
    target_type: DataType
    prepare: Callable[[], Callable[[pa.Array], pa.Array]]


def _build_encode_conversion(
    vocabulary: Vocabulary, specials_as_text: bool
) -> _Conversion:
    char_classes = character_classes()

    def prepare() -> Callable[[pa.Array], pa.Array]:
        encoder = TextEncoder(vocabulary, char_classes, specials_as_text)
        return lambda texts: encoder.encode(
            [text.decode(errors="replace").encode() for text in to_utf8_bytes(texts)]
        )

    return _Conversion("text", "ids", ArrayType(IntegerType()), prepare)


def _build_decode_conversion(
    vocabulary: Vocabulary, skip_specials: bool
) -> _Conversion:
    table = OffsetTable(vocabulary, skip_specials)
    return _Conversion("ids", "text", StringType(), lambda: table.decode)


def _apply_conversions(rows: DataFrame, *conversions: _Conversion) -> DataFrame:
    """Apply conversions in order, yielding chunk by chunk so a worker never holds a whole batch's output."""
    column_types = {field.name: field.dataType for field in rows.schema}
    column_types |= {step.target: step.target_type for step in conversions}
    # Use temporary aliases because mapInArrow treats a dot in a column name as nested field access.
    aliases = {name: f"column{index}" for index, name in enumerate(column_types)}

    def convert_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        converters = [step.prepare() for step in conversions]
        for batch in batches:
            source = batch[aliases[conversions[0].source]]
            sizes = (
                source.value_lengths()
                if pa.types.is_nested(source.type)
                else pc.binary_length(source)
            )
            for start, end in chunk_bounds(sizes.fill_null(0).to_numpy(), _CHUNK_SIZE):
                columns = dict(zip(batch.column_names, batch[start:end].columns))
                for step, converter in zip(conversions, converters):
                    columns[aliases[step.target]] = converter(
                        columns[aliases[step.source]]
                    )
                yield pa.record_batch(columns)

    schema = StructType(
        [
            StructField(aliases[name], data_type)
            for name, data_type in column_types.items()
        ]
    )
    return (
        rows.toDF(*map(aliases.get, rows.columns))
        .mapInArrow(convert_batches, schema)
        .toDF(*column_types)
    )


class TextEncoder:
    """Pre-tokenizes texts into pieces and encodes each distinct piece once."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        char_classes: np.ndarray,
        specials_as_text: bool = False,
    ):
        self._encoder = BacktrackingEncoder(vocabulary)
        self._classes = char_classes
        self._specials = {} if specials_as_text else vocabulary.specials
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        data = b"".join(texts)
        text_bounds = np.cumsum([0, *map(len, texts)])
        special_matches = [
            (start + match.start(), start + match.end(), self._specials[match[0]])
            for start, text in zip(text_bounds.tolist(), texts)
            for match in self._special.finditer(text)
        ]
        starts, ends, special_ids = np.array(special_matches, np.int64).reshape(-1, 3).T
        bounds = piece_bounds(
            data, np.concatenate([text_bounds, starts, ends]), self._classes
        )
        bounds = bounds[
            ~coverage_mask(
                np.searchsorted(bounds, starts) + 1,
                np.searchsorted(bounds, ends),
                len(bounds),
            )
        ]

        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ).dictionary_encode()
        packed_ids = self._packed_ids(pieces.dictionary.to_pylist())
        indices = pieces.indices.to_numpy().copy()
        indices[np.searchsorted(bounds, starts)] = len(packed_ids) + np.arange(
            len(starts)
        )
        packed_ids += [array("i", [special_id]).tobytes() for special_id in special_ids]

        counts = np.fromiter(map(len, packed_ids), np.int64) // 4
        ids = np.frombuffer(b"".join(packed_ids), np.int32)[
            concat_ranges((np.cumsum(counts) - counts)[indices], counts[indices])
        ]
        id_offsets = np.concatenate([[0], np.cumsum(counts[indices])])
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(bounds, text_bounds)].astype(np.int32), ids
        )

    def _packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        if self._known_bytes > MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        uncached = [piece for piece in pieces if piece not in self._known]
        packed_ids = [
            array("i", ids).tobytes() for ids in self._encoder.encode(uncached)
        ]
        self._known.update(zip(uncached, packed_ids))
        self._known_bytes += (
            _CACHE_ENTRY_BYTES * len(uncached)
            + sum(map(len, uncached))
            + sum(map(len, packed_ids))
        )
        return [self._known[piece] for piece in pieces]


class OffsetTable:
    """Lookup table of concatenated token bytes: token id ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, vocabulary: Vocabulary, skip_specials: bool = False):
        id_to_token = {token_id: token for token, token_id in vocabulary.tokens.items()}
        id_to_token |= {
            token_id: b"" if skip_specials else token
            for token, token_id in vocabulary.specials.items()
        }
        self._unknown = max(id_to_token) + 1
        tokens = [
            id_to_token.get(token_id, b"") for token_id in range(self._unknown + 1)
        ]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._offsets = np.cumsum([0, *map(len, tokens)])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        starts = self._offsets[ids]
        sizes = self._offsets[ids + 1] - starts
        data = self._bytes[concat_ranges(starts, sizes)].tobytes()
        list_ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        ends = np.concatenate([[0], np.cumsum(sizes)])[list_ends].tolist()
        return pa.array(
            [
                data[start:end].decode(errors="replace")
                for start, end in zip([0, *ends], ends)
            ],
            pa.string(),
        )

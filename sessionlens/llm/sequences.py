"""Encode a batch of texts as one flat array of 64-bit word hashes and compute rolling hashes over it."""

import re
import unicodedata
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 2**64))

_ASCII_SYMBOLS_TO_SPACES = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)
# Latin-1 signs, general punctuation, symbols, CJK punctuation and emoji.
_NON_ASCII_SYMBOLS = re.compile(
    "[\u0080-\u00bf\u2000-\u2bff\u3000-\u3003\u3008-\u301f\U0001f000-\U0001faff]"
)


class RollingHash:
    """Karp-Rabin hashes over sliding windows. After precomputation, the cost is independent of window length."""

    def __init__(self, values: np.ndarray):
        self._prefixes = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), MULTIPLIER)),
            out=self._prefixes[1:],
        )
        self._unshift = np.cumprod(np.full(len(values), _INVERSE))

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of each sliding window of ``length`` values."""
        hashes = self._prefixes[length:] - self._prefixes[:-length]
        hashes *= self._unshift[: len(hashes)]
        return hashes

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each ``[start, end)`` span, consistent with ``windows``."""
        return (self._prefixes[ends] - self._prefixes[starts]) * self._unshift[starts]


class Sequences:
    """Ragged array with one sequence per text: text ``i`` is stored in ``values[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, values: np.ndarray, lengths: Sequence[int] | np.ndarray):
        self.values = values
        self.lengths = np.asarray(lengths, np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(self.lengths)])

    def owners(self) -> np.ndarray:
        """Return the index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def window_starts(self, length: int) -> "Sequences":
        """Return the start offsets in ``values`` of all windows of size ``length`` that fit within a single text."""
        counts = np.maximum(self.lengths - length + 1, 0)
        return Sequences(concat_ranges(self.bounds[:-1], counts), counts)

    def grams(self, *lengths: int) -> list["Sequences"]:
        """Return the n-gram hashes of every text for each n in ``lengths``."""
        rolling_hash = RollingHash(self.values)
        starts = [self.window_starts(length) for length in lengths]
        return [
            Sequences(rolling_hash.windows(n)[offsets.values], offsets.lengths)
            for n, offsets in zip(lengths, starts)
        ]

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, an array aligned with ``values``, for each text."""
        totals = np.zeros(len(self.lengths), weights.dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(weights, self.bounds[:-1][non_empty])
        return totals


def hash_words(texts: Sequence[bytes]) -> Sequences:
    """Split each text on ASCII whitespace and hash the words without normalization."""
    hashes = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64) for text in texts
    ]
    return Sequences(
        np.concatenate([np.empty(0, np.uint64), *hashes]),
        [len(word_hashes) for word_hashes in hashes],
    )


def hash_tokens(texts: Sequence[bytes]) -> Sequences:
    """Hash the words of each text after normalizing case, punctuation and Unicode form."""
    return hash_words([fold(text) for text in texts])


def fold(text: bytes) -> bytes:
    """Apply NFKC normalization and case folding, and replace punctuation with spaces."""
    if not text.isascii():
        normalized = unicodedata.normalize(
            "NFKC", text.decode(errors="replace")
        ).casefold()
        text = _NON_ASCII_SYMBOLS.sub(" ", normalized).encode()
    return text.lower().translate(_ASCII_SYMBOLS_TO_SPACES)


def scope_hashes(hashes: np.ndarray, scope_ids: np.ndarray) -> np.ndarray:
    """Salt hashes with a scope id, such as a text index, so they only match within the same scope."""
    return hashes ^ (scope_ids.astype(np.uint64) * MULTIPLIER)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by at least one span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first position and each position where any key changes."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_run_start

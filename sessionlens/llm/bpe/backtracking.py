"""Compute the byte-pair encoding of a piece of text by backtracking, without applying any merges.

Two tokens are compatible if their concatenated bytes encode to exactly those two tokens. A piece has exactly one
tokenization in which all adjacent tokens are compatible, and that is its encoding. The search runs left to right,
taking the longest compatible match and backtracking when there is none. A position that has been backtracked from is
never revisited, so the running time is linear in the length of the piece.
"""

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np

from sessionlens.llm.bpe.vocabulary import Vocabulary

# The compatibility cache is cleared when it reaches this many entries.
MAX_KNOWN_PAIRS = 1 << 20

_BYTES = 0x100
_NONE = -1


class CompatibilityCache(dict):
    """Lazily computed cache of token pair compatibility, keyed by ``left * width + right``.

    Tokens are numbered by rank: single bytes first, then merged tokens in merge order.
    """

    def __init__(self, parts: list[tuple[int, int]]):
        super().__init__()
        self.width = _BYTES + len(parts)
        self._parts = parts
        self._merged = {
            left * self.width + right: token
            for token, (left, right) in enumerate(parts, _BYTES)
        }

    def __missing__(self, pair_key: int) -> bool:
        if len(self) >= MAX_KNOWN_PAIRS:
            self.clear()
        self[pair_key] = is_compatible = (
            pair_key not in self._merged
            and self.both_form(*divmod(pair_key, self.width))
        )
        return is_compatible

    def both_form(self, left: int, right: int) -> bool:
        """Return whether both tokens are fully merged before any merge crosses the boundary between them.

        Their merges are undone in reverse order. When two merges have the same rank, BPE applies the leftmost first.
        """
        while left >= _BYTES or right >= _BYTES:
            if left > right:
                rank_limit = left - 1
                left = self._parts[left - _BYTES][1]
            else:
                rank_limit = right
                right = self._parts[right - _BYTES][0]
            if self._merged.get(left * self.width + right, self.width) <= rank_limit:
                return False
        return True


class BacktrackingEncoder:
    def __init__(self, vocabulary: Vocabulary):
        vocab_bytes = [
            *(bytes([byte]) for byte in range(_BYTES)),
            *(left + right for left, right in vocabulary.merges),
        ]
        ranks = {token_bytes: token for token, token_bytes in enumerate(vocab_bytes)}
        merge_pairs = [(ranks[left], ranks[right]) for left, right in vocabulary.merges]
        self._compatible = CompatibilityCache(merge_pairs)
        self._ids = [vocabulary.tokens[token_bytes] for token_bytes in vocab_bytes]
        self._lengths = [len(token_bytes) for token_bytes in vocab_bytes]

        # A token is unreachable if its merge is always preempted by an earlier one.
        is_reachable = [True] * _BYTES
        for left, right in merge_pairs:
            is_reachable.append(
                is_reachable[left]
                and is_reachable[right]
                and self._compatible.both_form(left, right)
            )
        reachable_tokens = {
            token_bytes: token
            for token_bytes, token in ranks.items()
            if is_reachable[token]
        }
        self._shorter = [
            next(
                (
                    reachable_tokens[token_bytes[:end]]
                    for end in range(len(token_bytes) - 1, 0, -1)
                    if token_bytes[:end] in reachable_tokens
                ),
                _NONE,
            )
            for token_bytes in vocab_bytes
        ]
        # Aho-Corasick reports end offsets, so match in reverse to get start offsets.
        self._automaton = ahocorasick.Automaton()
        for token_bytes, token in reachable_tokens.items():
            self._automaton.add_word(
                token_bytes[::-1].decode("latin-1"), len(token_bytes) << 32 | token
            )
        self._automaton.make_automaton()

    def encode(self, pieces: list[bytes]) -> Iterator[list[int]]:
        """Yield the token ids of each piece."""
        longest_matches, start = self._longest_matches(pieces), 0
        for piece in pieces:
            yield [
                self._ids[token]
                for token in self._spell(longest_matches[start : start + len(piece)])
            ]
            start += len(piece) + 1

    def _longest_matches(self, pieces: list[bytes]) -> list[int]:
        """Return the longest token starting at each offset of the pieces, joined with a non-byte separator."""
        text = chr(_BYTES).join(piece.decode("latin-1") for piece in pieces)
        matches = np.fromiter(
            chain.from_iterable(self._automaton.iter(text[::-1])), np.int64
        )
        longest_matches = np.zeros(len(text), np.int64)
        np.maximum.at(longest_matches, matches[::2], matches[1::2])
        return (longest_matches[::-1] % 2**32).tolist()

    def _spell(self, candidates: list[int]) -> list[int]:
        """Tokenize one piece. ``candidates`` holds the longest untried token per position and is modified in place."""
        compatible = self._compatible
        lengths = self._lengths
        next_prefix = self._shorter
        width = self._compatible.width
        tokens, position, end = [], 0, len(candidates)
        while position < end:
            token = candidates[position]
            if token == _NONE:
                position -= lengths[tokens.pop()]
                continue
            candidates[position] = next_prefix[token]
            if not tokens or compatible[tokens[-1] * width + token]:
                tokens.append(token)
                position += lengths[token]
        return tokens

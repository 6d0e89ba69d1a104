"""Load the tokens and merges of a byte-level BPE tokenizer from a tokenizer JSON file or a tiktoken rank file."""

import json
import math
import os
from base64 import b64decode
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Tokenizer JSON stores these bytes as their Latin-1 characters and maps the rest, in order, to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_TO_LATIN_1 = {
    0x100 + index: byte
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))
}


@dataclass(frozen=True)
class Vocabulary:
    """Token-to-id mappings for regular and special tokens, plus ``merges`` as token pairs in priority order."""

    tokens: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    specials: dict[bytes, int]

    def __post_init__(self) -> None:
        known_tokens = {bytes([byte]) for byte in range(0x100)}
        for left, right in self.merges:
            if (
                left not in known_tokens
                or right not in known_tokens
                or left + right in known_tokens
            ):
                raise ValueError(
                    f"The merge of {left!r} and {right!r} must make a new token out of earlier ones."
                )
            known_tokens.add(left + right)
        if not known_tokens <= self.tokens.keys():
            raise ValueError("Every byte and the result of every merge needs an id.")


def load_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a tokenizer file on the driver. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable.

    Raises ``ValueError`` if the tokenizer is not a plain byte-level BPE, rather than silently encoding differently.
    """
    spec = json.loads(_read(filename, directory))
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens") or []
    unsupported = [
        model.get("type") != "BPE",
        spec.get("normalizer"),
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(f"{filename} is not a plain byte-level BPE tokenizer.")

    def to_bytes(token: str) -> bytes:
        return token.translate(_TO_LATIN_1).encode("latin-1")

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        {to_bytes(token): token_id for token, token_id in model["vocab"].items()},
        [(to_bytes(left), to_bytes(right)) for left, right in pairs],
        {token["content"].encode(): token["id"] for token in added_tokens},
    )


def load_ranks(
    filename: str,
    directory: str | None = None,
    specials: Mapping[str, int] | None = None,
) -> Vocabulary:
    """Load a ``.tiktoken`` file, where each line holds a Base64-encoded token and its rank, which is also its id.

    The format stores neither ``specials`` nor a split pattern, so the file must target the pattern in ``pieces``.
    Merges are reconstructed from the ranks. Raises ``ValueError`` if a special token id collides with a regular one,
    or if a token cannot be merged from lower-ranked tokens.
    """
    lines = filter(None, map(str.split, _read(filename, directory).splitlines()))
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    special_tokens = {
        token.encode(): token_id for token, token_id in (specials or {}).items()
    }
    if conflicting_ids := set(special_tokens.values()) & set(ranks.values()):
        raise ValueError(
            f"The ids {sorted(conflicting_ids)} belong to ordinary tokens."
        )
    merges = [
        _last_merge(token, ranks)
        for token in sorted(ranks, key=ranks.get)
        if len(token) > 1
    ]
    return Vocabulary(ranks, merges, special_tokens)


def _last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[bytes, bytes]:
    """Merge the token's bytes in ascending rank order and return the two remaining parts."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, index = min(
            (ranks.get(left + right, math.inf), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank > ranks[token]:
            raise ValueError(f"{token!r} cannot be merged from tokens of lower rank.")
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts[0], parts[1]


def _read(filename: str, directory: str | None) -> str:
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename).read_text(
        encoding="utf-8"
    )

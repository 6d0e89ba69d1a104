r"""Pre-tokenization: split texts into pieces whose boundaries no token can cross.

The pieces are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
Each boundary depends only on neighbouring characters, so boundary detection is vectorized with NumPy.
"""

import sys
from functools import cache

import numpy as np

OTHER, LETTER, NUMBER, BLANK = range(4)
# Suffixes that form a single piece with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class.

    Regex engines use different Unicode versions and disagree on thousands of letters, so the classes come from
    the engine that tokenizer files target. The ``tokenizers`` package is only required on the driver.
    """
    from tokenizers import Regex, normalizers

    characters = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for class_id, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")):
        classes[
            _code_points(
                normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
                    characters
                )
            )
        ] = class_id
    return classes


def piece_bounds(
    data: bytes, text_starts: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of piece boundaries in concatenated UTF-8 texts, including 0 and the end offset.

    ``text_starts`` holds the byte offset at which each text starts.
    """
    offsets = np.flatnonzero(
        np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
    )
    code_points = _code_points(data.decode() + "\0")
    class_ids = char_classes[code_points]
    is_text_boundary = np.zeros(len(code_points), bool)
    is_text_boundary[np.searchsorted(offsets, text_starts)] = is_text_boundary[0] = (
        is_text_boundary[-1]
    ) = True

    is_piece_start = is_text_boundary.copy()
    is_piece_start[1:] |= class_ids[1:] != class_ids[:-1]
    # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next piece.
    is_last_whitespace = (
        (class_ids[:-1] == BLANK) & (class_ids[1:] != BLANK) & ~is_text_boundary[1:]
    )
    is_piece_start[:-1] |= is_last_whitespace
    is_piece_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_piece_start & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + step] == ord(letter))
                & ~is_text_boundary[matches + step]
            ]
        is_piece_start[matches + 1], is_piece_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return offsets[is_piece_start]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")

"""Compute 64-bit hashes of case-folded words in any script without allocating a string per word."""

from __future__ import annotations

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np

SPACE, SIGN, LETTER, IDEOGRAPH = range(4)
# Character class of each major Unicode category; unlisted categories are treated as whitespace.
CHAR_CLASS_BY_CATEGORY = {"L": LETTER, "M": LETTER, "N": LETTER, "P": SIGN, "S": SIGN}
# No script is encoded beyond the fourth Unicode plane.
NUM_CODE_POINTS = 0x40000
BLOCK_CHARS = 1 << 16
# An odd multiplier with evenly spread bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashedWords(NamedTuple):
    """Word hashes with their start and exclusive end offsets in code points."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(utf8: bytes, signs: bool = False) -> HashedWords:
    """Split UTF-8 text into words and return their hashes and offsets.

    A word is a run of letters and digits, or a single ideograph. If ``signs`` is set, runs of
    punctuation and symbols are included too. Long texts are processed in blocks that end on word
    boundaries.
    """
    text = utf8.decode(errors="replace")
    class_table, hash_table = _get_char_tables()
    powers, inverse_powers = _get_hash_powers()
    blocks = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    offset = 0
    while offset < len(text):
        code_points = np.frombuffer(
            text[offset : offset + BLOCK_CHARS].encode("utf-32-le"), "<u4"
        ).astype(int)
        char_classes = class_table.take(code_points, mode="clip")
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = (char_classes[1:] != char_classes[:-1]) | (
            char_classes[1:] == IDEOGRAPH
        )
        boundaries = is_boundary.nonzero()[0]
        if offset + BLOCK_CHARS < len(text) and len(boundaries) > 2:
            boundaries = boundaries[:-1]
        starts = boundaries[:-1]
        block_size = boundaries[-1]
        terms = (
            hash_table.take(code_points[:block_size], mode="clip") * powers[:block_size]
        )
        hashes = np.add.reduceat(terms, starts) * inverse_powers[starts]
        word_indices = (char_classes[starts] >= (SIGN if signs else LETTER)).nonzero()[
            0
        ]
        blocks.append(
            (
                hashes[word_indices],
                starts[word_indices] + offset,
                boundaries[word_indices + 1] + offset,
            )
        )
        offset += block_size
    return HashedWords(*map(np.concatenate, zip(*blocks)))


def hash_ngrams(word_hashes: np.ndarray, max_n: int) -> list[np.ndarray]:
    """Return an array of n-gram hashes for each n from 1 to ``max_n``, indexed by start position."""
    ngram_hashes = [_mix_bits(word_hashes)]
    for offset in range(1, max_n):
        ngram_hashes.append(_mix_bits(ngram_hashes[-1][:-1] + word_hashes[offset:]))
    return ngram_hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    product = values * HASH_MULTIPLIER
    return product ^ (product >> np.uint64(32))


@cache
def _get_char_tables() -> tuple[np.ndarray, np.ndarray]:
    def classify_char(char: str) -> int:
        category = unicodedata.category(char)
        is_ideograph = category == "Lo" and unicodedata.east_asian_width(char) == "W"
        return (
            IDEOGRAPH
            if is_ideograph
            else CHAR_CLASS_BY_CATEGORY.get(category[0], SPACE)
        )

    code_points = range(NUM_CODE_POINTS)
    casefolded = np.fromiter(
        (ord(chr(code_point).casefold()[0]) for code_point in code_points), np.uint64
    )
    return np.fromiter(map(classify_char, map(chr, code_points)), np.uint8), _mix_bits(
        _mix_bits(casefolded)
    )


@cache
def _get_hash_powers() -> tuple[np.ndarray, np.ndarray]:
    bases = (HASH_MULTIPLIER, pow(int(HASH_MULTIPLIER), -1, 1 << 64))
    return tuple(np.cumprod(np.full(BLOCK_CHARS, base, np.uint64)) for base in bases)

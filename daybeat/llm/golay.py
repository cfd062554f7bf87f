"""Fuzzy hashing of 64-bit fingerprints with the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, its *nearest* codeword, and
within distance 4 of at most five more. If two words differ in one bit, the nearest codeword of
each is therefore among the other's nearby codewords.

A fingerprint is split into three segments. When two fingerprints differ in at most four bits,
either one segment is identical or two segments differ by one bit each. They therefore share a
bucket keyed on either an exact segment or the codeword indices of a pair of segments.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 4
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101
# The (bit offset, width) of each fingerprint segment.
BIT_SEGMENTS = ((0, 22), (22, 21), (43, 21))
NEARBY = 6


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return each word's codeword indices within distance 4, nearest first and padded with -1."""
    check_bits, corrections = _tables()
    index = words >> CHECK_BITS
    error_masks = corrections[check_bits[index] ^ (words & ((1 << CHECK_BITS) - 1))]
    return np.where(error_masks >= 0, index[:, None] ^ error_masks, -1)


def compute_bucket_keys(
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return about 47 ``(fingerprint, key, is_primary)`` entries per fingerprint.

    A key is primary if it is built from an exact segment or from nearest codewords only. Two
    similar fingerprints share a key that is primary for at least one of them. Since either could
    probe the other's bucket, only the one with the lower primary key does.
    """
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in BIT_SEGMENTS
    ]
    tables = [segment[:, None] for segment in segments]
    for first, second in combinations(map(nearby_codewords, segments), 2):
        pairs = (first[:, :, None] << INDEX_BITS) | second[:, None, :]
        tables.append(pairs.reshape(len(fingerprints), NEARBY * NEARBY))
    entries = []
    for table_id, keys in enumerate(tables):
        row, probe = (keys >= keys[:, :1]).nonzero()
        bucket_keys = keys[row, probe] | (table_id << 2 * INDEX_BITS)
        entries.append((fingerprints[row], bucket_keys.astype(np.int32), probe == 0))
    return tuple(map(np.concatenate, zip(*entries)))


def _compute_syndrome(word: int) -> int:
    while word.bit_length() > CHECK_BITS:
        word ^= GENERATOR_POLYNOMIAL << (
            word.bit_length() - GENERATOR_POLYNOMIAL.bit_length()
        )
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables: check bits by index, and index bits of low-weight errors by syndrome."""
    check_bits = np.array(
        [_compute_syndrome(index << CHECK_BITS) for index in range(1 << INDEX_BITS)]
    )
    error_masks: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(MAX_DISTANCE + 1):
        for bits in combinations(range(WORD_BITS), weight):
            error = sum(1 << bit for bit in bits)
            error_masks[_compute_syndrome(error)].append(error >> CHECK_BITS)
    return check_bits, np.array(
        [row + [-1] * (NEARBY - len(row)) for row in error_masks]
    )

"""The binary Golay code: every 23-bit word lies within 3 bits of exactly one codeword.

Two words that differ in at most 2 bits have a word between them that is
within 1 bit of both.  Decoding a word and all its 1-bit neighbours therefore
gives the two words a codeword in common, while each word gets six codewords
at most.  Codewords are numbered by their 12 data bits.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH = 23
CHECK_BITS = 11
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
GENERATOR = 0b101011100011


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << bit - CHECK_BITS
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and the high 11 bits, and the error pattern of each remainder."""
    low = np.array([_remainder(word) for word in range(1 << 12)])
    high = np.array([_remainder(word << 12) for word in range(1 << 11)])
    errors = np.zeros(1 << CHECK_BITS, dtype=np.int64)
    for weight in range(1, 4):
        for bits in combinations(range(LENGTH), weight):
            pattern = sum(1 << bit for bit in bits)
            errors[_remainder(pattern)] = pattern
    return low, high, errors


def decode(words: np.ndarray) -> np.ndarray:
    """Number of the codeword nearest to each 23-bit word."""
    low, high, errors = _tables()
    remainder = low[words & 0xFFF] ^ high[words >> 12]
    return (words ^ errors[remainder]) >> CHECK_BITS


def nearby_codewords(words: np.ndarray, bits: int = LENGTH) -> np.ndarray:
    """For each word of ``bits`` bits, the codewords of the word and its 1-bit neighbours.

    The result has ``bits + 1`` columns; repeats of a codeword in a row are -1.
    """
    flips = np.concatenate([[0], 1 << np.arange(bits)])
    found = np.sort(decode(words[:, None] ^ flips), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return found

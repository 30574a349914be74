"""Fuzzy hashing with the perfect binary Golay code, which has 4,096 codewords of 23 bits.

Every 23-bit word is within Hamming distance 3 of exactly one codeword. A word's hash keys are the codewords within
distance 4, of which there are either one or six. Two words at distance 2 or less always share a key, because the
codeword nearest to their midpoint is within distance 4 of both.
"""

from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
KEY_RADIUS, MOST_KEYS = 4, 6

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial. This is 0 for codewords, so it depends only on the bit errors."""
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (_GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_syndrome_table() -> np.ndarray:
    error_positions = (
        bits
        for weight in range(KEY_RADIUS + 1)
        for bits in combinations(range(WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    table = np.full((1 << CHECK_BITS, MOST_KEYS), -1, np.int32)
    entry_counts = np.zeros(len(table), int)
    for error, syndrome in zip(errors, compute_syndromes(errors)):
        table[syndrome, entry_counts[syndrome]] = error
        entry_counts[syndrome] += 1
    return table


_SYNDROME_TABLE = _build_syndrome_table()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return one row per word: the 12-bit indices of the codewords within distance 4, nearest first, padded with -1."""
    errors = _SYNDROME_TABLE[compute_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> CHECK_BITS)

"""Fuzzy hashing with the binary Golay code.

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11
INDEX_BITS = WORD_BITS - CHECK_BITS

# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101

# Words within this Hamming distance share at least one index from `find_nearby_indices`.
MAX_BIT_ERRORS = 2


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial over GF(2)."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + CHECK_BITS)) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


def _generate_error_patterns(max_weight: int) -> np.ndarray:
    bit_combinations = (
        bits
        for weight in range(max_weight + 1)
        for bits in combinations(range(WORD_BITS), weight)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_combinations])


@cache
def _build_index_corrections() -> np.ndarray:
    """Build a lookup table from syndrome to the XOR masks that map a word's upper bits to its nearby indices.

    Rows with only one mask are padded by repeating it.
    """
    error_patterns = _generate_error_patterns(3)
    error_by_syndrome = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    bit_flips = _generate_error_patterns(1)
    corrections = (
        bit_flips
        ^ error_by_syndrome[
            np.arange(1 << CHECK_BITS)[:, None] ^ _compute_syndromes(bit_flips)
        ]
    ) >> CHECK_BITS
    return np.array([np.resize(np.unique(row), 6) for row in corrections])


def find_nearby_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode each word and its one-bit neighbours, returning distinct (word position, codeword index) pairs.

    A word has one index, or six if it is at Hamming distance 3 from its codeword. Two words at distance 2
    have a common neighbour, so they share the index that the neighbour decodes to.
    """
    corrections = _build_index_corrections()[_compute_syndromes(words)]
    is_distinct = corrections != corrections[:, :1]
    is_distinct[:, 0] = True
    positions = np.nonzero(is_distinct)[0]
    return positions, (words[positions] >> CHECK_BITS) ^ corrections[is_distinct]

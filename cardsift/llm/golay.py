"""Fuzzy hashing with the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Decoding a
word and its 23 one-bit neighbours gives one or six codewords. Two words within Hamming distance 2
share a neighbour, and therefore at least one of those codewords.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_MAX_NEARBY_CODEWORDS = 6


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that yield nearby codewords, padded by repetition."""
    bits = [1 << position for position in range(WORD_BITS)]
    errors = np.array(
        [sum(flips) for weight in range(4) for flips in combinations(bits, weight)]
    )
    error_by_syndrome = errors[np.argsort(compute_syndromes(errors))]
    probe_masks = np.array([0, *bits])
    corrections = (
        probe_masks
        ^ error_by_syndrome[
            np.arange(len(errors))[:, None] ^ compute_syndromes(probe_masks)
        ]
    )
    return np.array(
        [np.resize(np.unique(row), _MAX_NEARBY_CODEWORDS) for row in corrections],
        np.int32,
    )


_CORRECTION_TABLE = _build_correction_table()


def find_nearby_codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of positions in `words` and 12-bit indices of nearby codewords."""
    corrections = _CORRECTION_TABLE[compute_syndromes(words)]
    rows, columns = np.nonzero(np.diff(corrections, axis=1, prepend=-1))
    return rows, (words[rows] ^ corrections[rows, columns]) >> _CHECK_BITS

"""Fuzzy hashing of 64-bit fingerprints with the perfect binary Golay code (23, 12, 7).

Every 23-bit word is within Hamming distance 3 of exactly one codeword, and within distance 4 of either one or six.
Two words at most 2 bits apart are both within distance 1 of a third word, and so within distance 4 of its codeword.
Hence they always share the 12-bit index of a nearby codeword.

Each fingerprint is split into three segments. At distance 2, one segment is identical and the next differs by at most
2 bits. At distance 5, two segments differ by at most 2 bits each. Bucket keys are built from these segment pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 5

_CODEWORD_BITS = 23
_CHECK_BITS = 11
_INDEX_BITS = _CODEWORD_BITS - _CHECK_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_SEARCH_RADIUS = 4
_MAX_NEARBY_CODEWORDS = 6
# The bit offset and width of each segment.
_SEGMENTS = [(0, 22), (22, 21), (43, 21)]


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder after division by the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _CODEWORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_error_patterns() -> np.ndarray:
    """Build a lookup table from each syndrome to its error patterns of up to four bits, padded with -1."""
    bit_combinations = (
        bits
        for weight in range(_SEARCH_RADIUS + 1)
        for bits in combinations(range(_CODEWORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_combinations])
    patterns = patterns[np.argsort(_compute_syndromes(patterns), kind="stable")]
    syndromes = _compute_syndromes(patterns)
    table = np.full((1 << _CHECK_BITS, _MAX_NEARBY_CODEWORDS), -1, np.int32)
    table[
        syndromes, np.arange(len(patterns)) - np.searchsorted(syndromes, syndromes)
    ] = patterns
    return table


_ERROR_PATTERNS = _build_error_patterns()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of the codewords within four bits of each 23-bit word, nearest first and padded with -1."""
    errors = _ERROR_PATTERNS[_compute_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def compute_bucket_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and their bucket keys. Fingerprints within ``max_distance`` bits share at least one key."""
    segments = [
        fingerprints >> offset & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    decoded = [find_nearby_codewords(segment) for segment in segments]
    anchors = (
        [segment[:, None] for segment in segments]
        if max_distance < len(segments)
        else decoded
    )
    rows, keys = [], []
    for segment_idx, (anchor, next_codewords) in enumerate(
        zip(anchors, decoded[1:] + decoded[:1])
    ):
        row_idx, anchor_idx, next_idx = np.nonzero(
            (anchor >= 0)[:, :, None] & (next_codewords >= 0)[:, None, :]
        )
        rows.append(row_idx)
        keys.append(
            (segment_idx << _CODEWORD_BITS | anchor[row_idx, anchor_idx]) << _INDEX_BITS
            | next_codewords[row_idx, next_idx]
        )
    return np.concatenate(rows), np.concatenate(keys)

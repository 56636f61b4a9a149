"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is decomposed into eight binary decisions. Each bit prefix has its own context tree, which branches on
the preceding bytes, most recent first. A node averages its own Krichevsky-Trofimov (KT) estimate with the
product of its children's weighted probabilities, so the root is a mixture over all prunings of the tree.

An *n-gram* is a byte and the ``depth`` bytes before it, packed as a little-endian integer. A *node id* packs the
context bytes, most recent in the highest position, followed by a byte holding a leading 1 and the bit prefix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from castledger.llm.batches import get_bytes_and_offsets

BITS_PER_BYTE = 8
# This byte never occurs in UTF-8. It marks the end of each text and pads the context before its start.
BOUNDARY_BYTE = 0xFF


def extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram for every byte and end-of-text marker, and the number of n-grams per text."""
    data, offsets = get_bytes_and_offsets(texts)
    pad_indices = np.concatenate(
        [
            np.zeros(depth, np.int64),
            np.repeat(offsets[1:], depth),
            np.full(BITS_PER_BYTE, len(data)),
        ]
    )
    padded = np.insert(data, pad_indices, BOUNDARY_BYTE)
    windows = np.ndarray(len(padded) - BITS_PER_BYTE + 1, "<i8", padded, strides=(1,))
    ngram_counts = np.diff(offsets) + 1
    indices = np.arange(ngram_counts.sum()) + np.repeat(
        np.arange(len(texts)) * (depth - 1), ngram_counts
    )
    return windows[indices] & ((1 << BITS_PER_BYTE * (depth + 1)) - 1), ngram_counts


@dataclass(frozen=True)
class TreeLevel:
    """The context-tree ``nodes`` at one ``depth``, sorted by ascending id.

    ``counts`` has one row for zeros and one for ones. ``log_weighted`` is the log weighted probability of those bits,
    and ``own_weight`` is the fraction of that probability contributed by the node's own KT estimate.
    """

    depth: int
    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_weight: np.ndarray

    @classmethod
    def inner(
        cls, depth: int, nodes: np.ndarray, counts: np.ndarray, log_children: np.ndarray
    ) -> TreeLevel:
        log_kt = _kt_log_probability(counts)
        log_sum = np.logaddexp(log_kt, log_children)
        return cls(
            depth, nodes, counts, log_sum - math.log(2), np.exp(log_kt - log_sum)
        )

    def sums_by_parent(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the parent ids, with this level's counts and log weighted probabilities summed by parent."""
        parents, parent_indices = np.unique(
            self.nodes >> 2 * BITS_PER_BYTE << BITS_PER_BYTE | self.nodes & 0xFF,
            return_inverse=True,
        )
        counts = np.stack([np.bincount(parent_indices, row) for row in self.counts])
        return parents, counts, np.bincount(parent_indices, self.log_weighted)

    def and_above(self, min_depth: int) -> list[TreeLevel]:
        """Return this level and its ancestors up to ``min_depth``. This level must contain all their descendants."""
        levels = [self]
        while levels[-1].depth > min_depth:
            levels.append(
                TreeLevel.inner(levels[-1].depth - 1, *levels[-1].sums_by_parent())
            )
        return levels


def build_leaf_level(
    ngrams: np.ndarray, counts: np.ndarray, depth: int, bit_index: int
) -> TreeLevel:
    """Build the leaf level of the context trees for one of the eight binary decisions."""
    nodes, node_indices = np.unique(
        _get_node_ids(ngrams, depth, bit_index, depth), return_inverse=True
    )
    bit_counts = (
        np.bincount(
            2 * node_indices + _get_decision_bits(ngrams, depth, bit_index),
            counts,
            2 * len(nodes),
        )
        .reshape(-1, 2)
        .T
    )
    return TreeLevel(
        depth, nodes, bit_counts, _kt_log_probability(bit_counts), np.ones(len(nodes))
    )


def compute_bit_probabilities(
    ngrams: np.ndarray, bit_index: int, levels: Sequence[TreeLevel]
) -> np.ndarray:
    """Compute the probability of each n-gram's bit by mixing estimates along its leaf-to-root path in ``levels``."""
    depth = levels[0].depth
    bits = _get_decision_bits(ngrams, depth, bit_index)
    probabilities = np.zeros(len(ngrams))
    for level in levels:
        node_indices = level.nodes.searchsorted(
            _get_node_ids(ngrams, depth, bit_index, level.depth)
        )
        estimate = (level.counts[bits, node_indices] + 0.5) / (
            level.counts.sum(axis=0)[node_indices] + 1
        )
        probabilities += level.own_weight[node_indices] * (estimate - probabilities)
    return probabilities


def _get_node_ids(
    ngrams: np.ndarray, depth: int, bit_index: int, node_depth: int
) -> np.ndarray:
    contexts = (ngrams & ((1 << BITS_PER_BYTE * depth) - 1)) >> BITS_PER_BYTE * (
        depth - node_depth
    )
    return contexts << BITS_PER_BYTE | (
        1 << BITS_PER_BYTE | ngrams >> BITS_PER_BYTE * depth
    ) >> (BITS_PER_BYTE - bit_index)


def _get_decision_bits(ngrams: np.ndarray, depth: int, bit_index: int) -> np.ndarray:
    return ngrams >> (BITS_PER_BYTE * depth + BITS_PER_BYTE - 1 - bit_index) & 1


def _kt_log_probability(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given counts of zeros and ones."""
    zeros, ones = counts
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - 2 * math.lgamma(0.5)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, uniques = pd.factorize(values)
    return np.fromiter(map(math.lgamma, uniques), float)[codes]

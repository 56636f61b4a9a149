"""Label propagation steps that run in Python, each on a single block of links."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from castledger.operators.in_block import Block, build_block_row, received

# Pickle these functions by value so that the package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Labels are penalized by size, in increments of 1/20 of all links. Small labels merge without penalty, and at
# most this many labels are penalized, which bounds the size of the penalty lookup.
PENALTY_STEPS = 20

# A block's labels, their total winning votes, and the labels that would be penalized based on this block alone.
LABELS_SCHEMA = "block int, label binary, votes bigint, large array<bigint>"


def own_labels(block: Block) -> pa.Table:
    return _build_label_row(block, block["nodes"], 0)


def send_labels(block: Block) -> pa.Table:
    return block.send(block.array("label", np.int64))


def adopt_labels(
    block: Block, parcels: pa.Table, penalties: dict[int, int], hub_labels: list[int]
) -> pa.Table:
    """Assign each node its highest-scoring received label. Hubs, whose votes span blocks, use ``hub_labels``."""
    labels, label_indices = np.unique(received(parcels, np.int64), return_inverse=True)
    positions = np.arange(len(block["nodes"]))
    vote_keys = (
        np.repeat(positions * len(labels), block["sizes"])
        + label_indices[block["sources"]]
    )
    vote_keys, votes = np.unique(vote_keys, return_counts=True)
    node_idx, label_idx = np.divmod(vote_keys, len(labels))

    penalty = np.zeros_like(labels)
    for label, steps in penalties.items():
        penalty[labels == label] = steps
    scores = (
        votes * PENALTY_STEPS
        - block["degrees"][node_idx] * penalty[label_idx]
        + compute_tie_breakers(labels)[label_idx]
    )
    best_idx = np.flatnonzero(
        scores
        == np.maximum.reduceat(scores, np.searchsorted(node_idx, positions))[node_idx]
    )
    best_idx = best_idx[np.searchsorted(node_idx[best_idx], positions)]

    new_labels = labels[label_idx[best_idx]]
    votes = votes[best_idx]
    new_labels[block["hub_places"]], votes[block["hub_places"]] = (
        np.array(hub_labels, np.int64)[block["hubs"]],
        0,
    )
    return _build_label_row(block, new_labels, int(votes.sum()))


def hub_ballots(block: Block) -> pa.Table:
    """Return a ``hub, label`` vote for each link to a hub on the opposite side of the bipartite graph."""
    return pa.table(
        {
            "hub": block["far_hubs"],
            "label": block.array("label", np.int64)[block["far_hub_places"]],
        }
    )


def label_sizes(block: Block, wanted: list[int]) -> pa.Table:
    """Return ``label, size`` for each node whose label is in ``wanted``. ``size`` is its link count in the block."""
    labels = block.array("label", np.int64)
    mask = np.isin(labels, wanted)
    return pa.table({"label": labels[mask], "size": block["sizes"][mask]})


def compute_tie_breakers(labels: np.ndarray) -> np.ndarray:
    """Return the low 40 bits of each label's XXH64 hash (seed 42), scaled to [0, 1)."""
    primes = (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    )
    hashes = labels.view(np.uint64) * np.uint64(primes[1])
    hashes = (hashes << 31 | hashes >> 33) * np.uint64(primes[0]) ^ np.uint64(
        primes[4] + 42 + 8
    )
    hashes = (hashes << 27 | hashes >> 37) * np.uint64(primes[0]) + np.uint64(primes[3])
    hashes = (hashes ^ hashes >> 33) * np.uint64(primes[1])
    hashes = (hashes ^ hashes >> 29) * np.uint64(primes[2])
    return (hashes ^ hashes >> 32) % 2**40 / 2**40


def _build_label_row(block: Block, labels: np.ndarray, votes: int) -> pa.Table:
    unique_labels, label_indices = np.unique(labels, return_inverse=True)
    large_labels = unique_labels[
        np.bincount(label_indices, block["sizes"]) * PENALTY_STEPS
        >= len(block["sources"])
    ]
    return build_block_row(
        block.number, label=labels.tobytes(), votes=votes, large=large_labels
    )

"""PageRank steps that run in Python workers, each on one block of links."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from castledger.operators.in_block import Block, build_block_row

# Pickle this module by value so the package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARES_SCHEMA = "block int, share binary"
# The updated shares, plus the two maxima that bound the previous iteration's error.
CHECKED_SHARES_SCHEMA = f"{SHARES_SCHEMA}, residual double, leverage double"


def first_shares(members: Block, damping: float, mean_degree: float) -> pa.Table:
    return build_block_row(
        members.number,
        share=(1 - damping + damping * members["degrees"] / mean_degree).tobytes(),
    )


def send_flows(members: Block) -> pa.Table:
    return members.send(members.array("share", np.float64) / members["degrees"])


def return_flows(groups: Block, parcels: pa.Table) -> pa.Table:
    return groups.send(groups.totals(parcels) / groups["degrees"])


def next_shares(
    members: Block,
    parcels: pa.Table,
    damping: float,
    mean_degree: float,
    momentum: float,
    gain: float,
) -> pa.Table:
    """Update each ``share`` using its residual and a momentum term based on the change since ``earlier``."""
    share = members.array("share", np.float64)
    prev_share = members.array("earlier", np.float64)
    reset_prob = 1 - damping
    relative_degree = members["degrees"] / mean_degree
    residual = reset_prob + damping * members.totals(parcels) - share
    return build_block_row(
        members.number,
        share=(share + momentum * (share - prev_share) + gain * residual).tobytes(),
        residual=np.max(np.abs(residual) / (1 + relative_degree)),
        leverage=np.max(relative_degree / np.maximum(share, reset_prob)),
    )

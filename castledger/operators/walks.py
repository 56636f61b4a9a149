"""PageRank for the members of a bipartite member-group graph."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castledger.operators import flows
from castledger.operators.blocks import link_blocks, filter_valid_links
from castledger.operators.in_block import MESSAGE_SCHEMA, Block
from castledger.operators.stages import materialize, stage

# Typical settings converge in about 15 iterations. A tolerance below floating-point error would never be met.
MAX_ITERATIONS = 500


def compute_pagerank(links: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute each member's PageRank score as ``share``, normalized to a mean of 1.

    ``links`` must contain distinct integer ``group, member`` pairs. With probability ``damping``, the random walk moves
    to one of the member's groups and then to one of that group's members; otherwise it teleports to any member. Each
    iteration passes messages from member blocks to group blocks and back, without shuffling links or pairing members.

    The walk is reversible, so Chebyshev acceleration applies and cuts the iteration count by about 75%.
    Iteration stops once the residuals guarantee that every score is within the relative ``tolerance``.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance must be positive"
        )
    staged_links = stage(filter_valid_links(links))
    if not staged_links.count:
        return staged_links.rows.select("member", F.lit(1.0).alias("share"))

    with link_blocks(staged_links) as (members, groups):
        degrees = members.map(
            partial(Block.by_node, name="degrees", kind=np.int64),
            "node bigint, degrees bigint",
        )
        walk_params = {
            "damping": damping,
            "mean_degree": staged_links.count / degrees.count(),
        }
        previous_state = state = stage(
            members.map(partial(flows.first_shares, **walk_params), flows.SHARES_SCHEMA)
        )
        for momentum, gain in islice(_chebyshev_weights(damping), MAX_ITERATIONS):
            blocks = members.holding(state.rows.select("block", "share"))
            blocks = blocks.holding(
                previous_state.rows.select("block", F.col("share").alias("earlier"))
            )
            inflow = groups.receive(
                blocks.map(flows.send_flows, MESSAGE_SCHEMA),
                flows.return_flows,
                MESSAGE_SCHEMA,
            )
            update_scores = partial(
                flows.next_shares, momentum=momentum, gain=gain, **walk_params
            )
            updated = blocks.receive(inflow, update_scores, flows.CHECKED_SHARES_SCHEMA)
            next_state = stage(
                updated, residual=F.max("residual"), leverage=F.max("leverage")
            )
            if previous_state is not state:
                previous_state.discard()
            # The degree vector is stationary under the walk, so residuals within r * (1 + relative degree) imply
            # errors within r * (share + relative degree) / (1 - damping).
            error = (
                next_state.measures["residual"]
                * (1 + next_state.measures["leverage"])
                / (1 - damping)
            )
            if error <= tolerance / (1 + tolerance):
                break
            previous_state, state = state, next_state
        else:
            raise ArithmeticError(
                f"the shares are still off by up to {error:.2g} after {MAX_ITERATIONS} steps"
            )
        unpack_scores = partial(Block.by_node, name="share", kind=np.float64)
        scores = materialize(
            members.holding(state.rows).map(unpack_scores, "node bigint, share double")
        )
    for temp_stage in (staged_links, state, next_state):
        temp_stage.discard()
    return scores.toDF("member", "share")


def _chebyshev_weights(damping: float) -> Iterator[tuple[float, float]]:
    """Yield each iteration's momentum and residual weights, for eigenvalues from ``1 - damping`` to 1."""
    centre, radius = 1 - damping / 2, damping / 2
    yield 0.0, 1 / centre
    ratio = radius / centre
    while True:
        previous_ratio = ratio
        ratio = 1 / (2 * centre / radius - ratio)
        yield ratio * previous_ratio, 2 * ratio / radius

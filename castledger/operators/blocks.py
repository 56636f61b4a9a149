"""Block partitioning of a bipartite graph for iterative message passing.

Members and groups are each hash-partitioned into cached blocks of bounded size that hold their links. An iteration
shuffles one array from each block to each block on the other side. The array holds a node's value once, however many
of its links lead to that block, and omits ids because both sides know the order. The links of a hub (a high-degree
node) are distributed across all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castledger.operators import in_block
from castledger.operators.joins import find_hot_keys
from castledger.operators.stages import Stage, persisted

# Approximate maximum number of links a task holds in memory. Smaller blocks are used so that every core gets one.
LINKS_PER_BLOCK = 4_000_000
MIN_LINKS_PER_TASK = 50_000
# A node is a hub if its degree reaches roughly this fraction of the maximum block size.
HUB_SHARE = 0.25


@dataclass(frozen=True)
class BipartiteSide:
    """One side of the graph (members or groups): ``count`` blocks, one per row of ``rows``, and the hub degrees."""

    rows: DataFrame
    count: int
    hub_degrees: list[int]

    def holding(self, state: DataFrame) -> BipartiteSide:
        """Return a copy with the blocks joined to ``state``, which has one row per ``block``."""
        return replace(
            self,
            rows=self.rows.join(
                state.repartitionById(self.count, "block").hint("merge"), "block"
            ),
        )

    def map(self, func: Callable, schema: str) -> DataFrame:
        """Apply ``func(block)`` to each block and return the resulting rows."""
        return self.rows.mapInArrow(in_block.make_block_mapper(func), schema)

    def receive(self, messages: DataFrame, func: Callable, schema: str) -> DataFrame:
        """Cogroup each block with its messages from the other side and apply ``func(block, messages)``."""
        grouped_messages = messages.repartitionById(self.count, "block").groupBy(
            "block"
        )
        return (
            self.rows.groupBy("block")
            .cogroup(grouped_messages)
            .applyInArrow(in_block.make_message_handler(func), schema)
        )


def filter_valid_links(links: DataFrame) -> DataFrame:
    """Cast ``group, member`` to bigint and drop links with a null endpoint."""
    return links.select(
        *[F.col(node_col).cast("bigint") for node_col in ("group", "member")]
    ).dropna()


@contextmanager
def link_blocks(links: Stage) -> Iterator[tuple[BipartiteSide, BipartiteSide]]:
    """Yield the cached member and group sides. ``links`` must be staged, non-empty ``filter_valid_links`` output."""
    num_cores = links.rows.sparkSession.sparkContext.defaultParallelism
    min_blocks = math.ceil(links.count / LINKS_PER_BLOCK)
    num_blocks = max(
        min_blocks,
        min(
            math.ceil(min_blocks / num_cores) * num_cores,
            links.count // MIN_LINKS_PER_TASK,
        ),
    )
    hubs = {
        node_col: sorted(
            node
            for (node,) in find_hot_keys(
                links.rows, node_col, math.ceil(LINKS_PER_BLOCK * HUB_SHARE)
            ).collect()
        )
        for node_col in ("member", "group")
    }

    def get_block_id(node_col: str) -> Column:
        hub_link_hash = F.when(
            F.col(node_col).isin(hubs[node_col]),
            F.xxhash64(F.lit(node_col), "group", "member"),
        )
        return F.pmod(
            hub_link_hash.otherwise(F.xxhash64(node_col)), F.lit(num_blocks)
        ).cast("int")

    def build_side(local_col: str, remote_col: str) -> BipartiteSide:
        links_by_hub = links.rows.filter(
            F.col(local_col).isin(hubs[local_col])
        ).groupBy(local_col)
        local_hubs = sorted(
            map(
                tuple,
                links_by_hub.agg(
                    F.count("*"), F.min(get_block_id(local_col))
                ).collect(),
            )
        )
        partitioned = links.rows.repartitionById(
            num_blocks, get_block_id(local_col)
        ).select(
            local_col, remote_col, get_block_id(local_col), get_block_id(remote_col)
        )
        build_block = partial(
            in_block.arrange,
            blocks=num_blocks,
            hubs=local_hubs,
            far_hubs=hubs[remote_col],
        )
        blocks = partitioned.toDF("node", "far_node", "block", "far_block").mapInArrow(
            build_block, in_block.BLOCK_SCHEMA
        )
        return BipartiteSide(
            blocks.repartitionById(num_blocks, "block"),
            num_blocks,
            [degree for _, degree, _ in local_hubs],
        )

    members = build_side("member", "group")
    groups = build_side("group", "member")
    with persisted(members.rows), persisted(groups.rows):
        yield members, groups

"""Community detection by label propagation between members and their groups."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from castledger.operators import votes
from castledger.operators.blocks import BipartiteSide, link_blocks, filter_valid_links
from castledger.operators.in_block import MESSAGE_SCHEMA, Block
from castledger.operators.stages import Stage, materialize, stage
from castledger.operators.votes import LABELS_SCHEMA, PENALTY_STEPS


def detect_member_communities(links: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Assign each member to a ``community`` of members that mostly share groups with one another.

    ``links`` has distinct integer ``group, member`` pairs. In each iteration, every group adopts the most frequent
    label among its members, then every member the most frequent among its groups. As in bipartite modularity, large
    labels are penalised by their expected vote count, so a high-degree member can't collapse the graph
    into one community. The result doesn't depend on row order or partitioning.

    Iteration stops when the fraction of intra-community links grows by less than ``tolerance``. That fraction
    can't exceed 1, so this takes at most 1 / ``tolerance`` + 1 iterations.
    """
    if not 0 < tolerance < 1:
        raise ValueError(f"the tolerance must lie between 0 and 1, not at {tolerance}")
    staged_links = stage(filter_valid_links(links))
    if not staged_links.count:
        return staged_links.rows.select("member", F.col("member").alias("community"))

    with link_blocks(staged_links) as (members, groups):
        labels, prev_internal_links = (
            _stage_labels(members.map(votes.own_labels, LABELS_SCHEMA)),
            0,
        )
        while True:
            labels = _propagate_labels(labels, members, groups, staged_links.count)[0]
            labels, internal_links = _propagate_labels(
                labels, groups, members, staged_links.count
            )
            improvement, prev_internal_links = (
                internal_links - prev_internal_links,
                internal_links,
            )
            if improvement < tolerance * staged_links.count:
                break
        get_node_labels = partial(Block.by_node, name="label", kind=np.int64)
        communities = materialize(
            members.holding(labels.rows).map(
                get_node_labels, "node bigint, label bigint"
            )
        )
    labels.discard()
    staged_links.discard()
    return communities.toDF("member", "community")


def _stage_labels(labels: DataFrame) -> Stage:
    return stage(
        labels,
        votes=F.sum("votes"),
        large=F.array_distinct(F.flatten(F.collect_list("large"))),
    )


def _propagate_labels(
    labels: Stage, senders: BipartiteSide, receivers: BipartiteSide, num_links: int
) -> tuple[Stage, int]:
    """Assign each node in ``receivers`` its neighbours' highest-scoring label, and discard the input ``labels``.

    Returns the new labels and the number of links whose endpoints now share a label.
    """
    senders = senders.holding(labels.rows)
    penalties = _compute_label_penalties(senders, labels.measures["large"], num_links)
    hubs = _select_hub_labels(senders, receivers.hub_degrees, penalties)
    update_labels = partial(
        votes.adopt_labels, penalties=penalties, hub_labels=[hub.label for hub in hubs]
    )
    new_labels = _stage_labels(
        receivers.receive(
            senders.map(votes.send_labels, MESSAGE_SCHEMA), update_labels, LABELS_SCHEMA
        )
    )
    labels.discard()
    return new_labels, new_labels.measures["votes"] + sum(hub.votes for hub in hubs)


def _compute_label_penalties(
    senders: BipartiteSide, large_labels: list[int], num_links: int
) -> dict[int, int]:
    """Return the non-zero penalties by label.

    Only ``large_labels`` need checking: a label with a given share of all links reaches that share in some block.
    """
    if not large_labels:
        return {}
    sizes = senders.map(
        partial(votes.label_sizes, wanted=large_labels), "label bigint, size int"
    )
    penalties = sizes.groupBy("label").agg(
        F.floor(F.sum("size") * PENALTY_STEPS / num_links).alias("penalty")
    )
    return dict(penalties.filter(F.col("penalty") > 0).collect())


def _select_hub_labels(
    senders: BipartiteSide, hub_degrees: list[int], penalties: dict[int, int]
) -> list[Row]:
    """Return each hub's top ``label`` and its ``votes``, using the same scoring as ``votes.adopt_labels``."""
    if not hub_degrees:
        return []
    penalty = F.coalesce(
        *[F.when(F.col("label") == label, steps) for label, steps in penalties.items()],
        F.lit(0),
    )
    score = (
        F.col("votes") * PENALTY_STEPS
        - F.lit(hub_degrees).cast("array<bigint>")[F.col("hub")] * penalty
    )
    tie_break = F.pmod(F.xxhash64("label"), F.lit(2**40)) / 2**40
    return sorted(
        senders.map(votes.hub_ballots, "hub int, label bigint")
        .groupBy("hub", "label")
        .agg(F.count("*").alias("votes"))
        .withColumn("merit", F.struct(score + tie_break, F.bitwise_not("label")))
        .groupBy("hub")
        .agg(
            F.max_by("label", "merit").alias("label"),
            F.max_by("votes", "merit").alias("votes"),
        )
        .collect()
    )

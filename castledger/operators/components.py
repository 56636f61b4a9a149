"""Connected components by iterative graph contraction. The iteration count doesn't depend on the diameter."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castledger.operators.in_task import chunk_roots
from castledger.operators.joins import join_lookup
from castledger.operators.stages import Stage, stage, staged

# Approximate number of edges a task holds in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def connected_members(links: DataFrame) -> DataFrame:
    """Label each member with its connected ``component`` in the member-group graph.

    ``links`` has ``group, member`` ids with absolute values below 2**62, and may contain duplicates. It should be read
    from files without a shuffle, so that a retried task sees the same chunks. The labels are arbitrary.

    Groups are also nodes, so the graph has one edge per link and no member pairs are generated. Each iteration
    merges every node into the node with the lowest random priority it is known to be connected to. This removes a
    constant fraction of the nodes regardless of partitioning, so the number of iterations is logarithmic.
    """
    edges = links.select(
        (F.col("member") * 2).alias("node"), (F.col("group") * 2 + 1).alias("root")
    )
    iterations = [stage(_build_stars(edges, seed=0))]
    while True:
        with staged(_contract_edges(iterations[-1].rows)) as remaining_edges:
            if not remaining_edges.count:
                break
            # Coalesce into full chunks so that more nodes can be merged locally.
            coalesced_edges = remaining_edges.rows.coalesce(
                math.ceil(remaining_edges.count / EDGES_PER_CHUNK)
            )
            iterations.append(
                stage(_build_stars(coalesced_edges, seed=len(iterations)))
            )

    members = _resolve_final_labels(iterations).filter(F.col("node").bitwiseAND(1) == 0)
    return members.select(
        F.shiftright("node", 1).alias("member"), F.col("label").alias("component")
    )


def _resolve_final_labels(iterations: list[Stage]) -> DataFrame:
    """Resolve each node's final label, joining the iterations in reverse so only the last join spans the full graph."""
    later_stage = iterations[-1]
    labels = _get_node_labels(later_stage.rows)
    for earlier_stage in reversed(iterations[:-1]):
        joined = join_lookup(
            _get_node_labels(earlier_stage.rows),
            labels.toDF("label", "final"),
            "label",
            "left",
        )
        resolved = stage(
            joined.select("node", F.coalesce("final", "label").alias("label"))
        )
        earlier_stage.discard()
        later_stage.discard()
        later_stage, labels = resolved, resolved.rows
    return labels


def _build_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its component ``root`` in each edge chunk, and use the lowest-priority root as its ``label``.

    A node's window partition has at most one row per chunk, regardless of its degree.
    """
    # For a fixed seed, the hash of a single 64-bit integer is one-to-one, so priorities are unique.
    endpoints = [F.col(name).cast("bigint") for name in ("node", "root")]
    edges_with_priorities = edges.select(
        *endpoints, *[F.xxhash64(F.lit(seed), endpoint) for endpoint in endpoints]
    )
    find_roots = partial(chunk_roots, edges_per_chunk=EDGES_PER_CHUNK)
    stars = edges_with_priorities.mapInArrow(
        find_roots, "node bigint, root bigint, priority bigint"
    )
    priority_window = Window.partitionBy("node").orderBy("priority")
    return stars.select(
        "node",
        "root",
        F.first("root").over(priority_window).alias("label"),
        (F.row_number().over(priority_window) == 1).alias("is_first"),
    )


def _get_node_labels(stars: DataFrame) -> DataFrame:
    return stars.filter("is_first").select("node", "label")


def _contract_edges(stars: DataFrame) -> DataFrame:
    """Return the deduplicated edges between labels, excluding self-loops."""
    root_edges = stars.select(
        F.col("label").alias("other"), F.col("root").alias("node")
    ).distinct()
    label_edges = join_lookup(root_edges, _get_node_labels(stars), "node").filter(
        F.col("other") != F.col("label")
    )
    return (
        label_edges.select(F.least("other", "label"), F.greatest("other", "label"))
        .toDF("node", "root")
        .distinct()
    )

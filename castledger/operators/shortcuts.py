"""Shortest paths in sparse, high-diameter graphs, using far fewer iterations than the paths have hops.

Each iteration contracts low-degree nodes, replacing them with shortcut edges between their neighbours. This shrinks
every chain, tree or ladder by a constant fraction. The remaining graph is solved by edge relaxation, and the
contracted nodes then derive their distances from their neighbours, in reverse contraction order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castledger.operators.joins import join_lookup, repeated_lookups
from castledger.operators.rows import (
    with_literal_columns,
    union_by_name,
    add_column_suffix,
)
from castledger.operators.stages import Stage, materialize, stage

SOURCE = 2**63 - 1

# Contracting a node of degree three or less adds no more edges than it removes.
_MAX_CONTRACTION_DEGREE = 3
# Contraction stops when an iteration would affect at most this fraction of the edges.
_MIN_CONTRACTION_RATIO = 0.01


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return ``node, length`` for each node reachable from ``SOURCE`` via undirected ``node, other, length`` edges."""
    arcs = _shortest_arcs(edges.union(edges.select("other", "node", "length")))
    contractions = []
    while (
        removed_arcs := stage(_arcs_of_removable_nodes(arcs.rows))
    ).count > _MIN_CONTRACTION_RATIO * arcs.count:
        contractions.append(removed_arcs.rows)
        previous = arcs
        arcs = _shortest_arcs(_contract_nodes(arcs.rows, removed_arcs.rows))
        previous.discard()

    distances = _relax_until_converged(arcs.rows)
    for removed_arcs in reversed(contractions):
        neighbour_distances = join_lookup(
            removed_arcs, distances.toDF("other", "before"), "other"
        )
        restored = neighbour_distances.groupBy("node").agg(
            F.min(F.col("before") + F.col("length")).alias("length")
        )
        distances = materialize(distances.union(restored).hint("rebalance"))
    return distances


def _shortest_arcs(arcs: DataFrame) -> Stage:
    return stage(
        arcs.groupBy("node", "other").agg(
            F.min("length").cast("bigint").alias("length")
        )
    )


def _arcs_of_removable_nodes(arcs: DataFrame) -> DataFrame:
    """Return the outgoing arcs of an independent set of low-degree nodes, chosen by locally minimal priority."""
    degrees = arcs.groupBy("node").agg(
        F.count("*").alias("degree"), F.bit_xor("other").alias("around")
    )
    # Include the neighbours in the hash so that a node gets a new priority whenever they change.
    priority = F.struct(F.xxhash64("node", "around").alias("lot"), "node").alias(
        "priority"
    )
    candidates = degrees.filter(
        (F.col("degree") <= _MAX_CONTRACTION_DEGREE) & (F.col("node") != SOURCE)
    ).select("node", priority)
    return (
        join_lookup(arcs, candidates, "node")
        .transform(join_lookup, candidates.toDF("other", "rival"), "other", "left")
        .groupBy("node", "priority")
        .agg(
            F.min("rival").alias("rival"),
            F.collect_list(F.struct("other", "length")).alias("arcs"),
        )
        .filter(F.col("rival").isNull() | (F.col("priority") < F.col("rival")))
        .select("node", F.inline("arcs"))
    )


def _contract_nodes(arcs: DataFrame, removed_arcs: DataFrame) -> DataFrame:
    """Remove each ``node`` of ``removed_arcs`` from the graph and add a shortcut for every two-hop path through it."""
    incident_arcs = removed_arcs.select("node", "other").union(
        removed_arcs.select("other", "node")
    )
    paths = (
        add_column_suffix(removed_arcs, "a", "node")
        .join(add_column_suffix(removed_arcs, "b", "node"), "node")
        .filter("other_a != other_b")
    )
    shortcuts = paths.select(
        "other_a", "other_b", F.col("length_a") + F.col("length_b")
    )
    return arcs.join(incident_arcs, ["node", "other"], "left_anti").union(shortcuts)


def _relax_until_converged(arcs: DataFrame) -> DataFrame:
    """Compute ``node, length`` by relaxing edges until no distance improves (Bellman-Ford)."""
    initial = with_literal_columns(
        arcs.sparkSession.range(1, numPartitions=1).toDF("length"),
        node=SOURCE,
        improved=True,
    )
    distances = stage(initial, improved=F.count_if("improved"))
    with repeated_lookups(
        arcs.withColumnRenamed("length", "step"), "node"
    ) as join_arcs:
        while distances.measures["improved"]:
            frontier = join_arcs(distances.rows.filter("improved"))
            candidates = frontier.select(
                F.col("other").alias("node"),
                (F.col("length") + F.col("step")).alias("offer"),
            )
            min_length = F.least(F.min("length"), F.min("offer"))
            improved = ~min_length.eqNullSafe(F.min("length"))
            merged = (
                union_by_name([distances.rows, candidates])
                .groupBy("node")
                .agg(min_length.alias("length"), improved.alias("improved"))
            )
            previous, distances = distances, stage(
                merged, improved=F.count_if("improved")
            )
            previous.discard()
    return distances.rows.select("node", "length")

"""Breadth-first search (BFS) distances from a set of groups, with no depth limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castledger.operators.components import connected_members
from castledger.operators.in_task import compute_bfs_distances
from castledger.operators.joins import join_lookup, repeated_lookups
from castledger.operators.rows import with_literal_columns, union_by_name
from castledger.operators.shortcuts import SOURCE, shortest_path_lengths
from castledger.operators.stages import materialize, stage

# A BFS this deep is following long, sparse paths, so it is worth splitting the remaining graph into components.
LEVELS_BEFORE_SPLITTING = 8
# Components with at most this many links are searched within a single task.
MAX_LINKS_PER_TASK = 200_000


def compute_member_distances(links: DataFrame, start_groups: DataFrame) -> DataFrame:
    """Compute each member's ``distance``: 1 in a start group, otherwise 1 plus the minimum in any of its groups.

    ``links`` has distinct ``group, member`` pairs and ``start_groups`` has a ``group`` column. Unreachable
    members have a null distance.

    The links are partitioned once, and each BFS level writes only its frontier. After the dense core is visited,
    the remaining graph splits into components. Small ones are searched in parallel within tasks and large ones
    with shortcut edges, so a long path doesn't cost one Spark job per hop.
    """
    links = materialize(links)
    frontier = materialize(start_groups.distinct())
    levels = [
        links.select("member", F.lit(0).cast("bigint").alias("distance")).limit(0)
    ]
    with repeated_lookups(links, "group") as join_on_group, repeated_lookups(
        links, "member"
    ) as join_on_member:
        for distance in range(1, LEVELS_BEFORE_SPLITTING + 1):
            # A neighbour of the frontier is either unvisited or in the previous level, so only that level is excluded.
            new_members = stage(
                join_on_group(frontier)
                .select("member")
                .distinct()
                .join(levels[-1], "member", "left_anti")
            )
            if not new_members.count:
                break
            levels.append(new_members.rows.withColumn("distance", F.lit(distance)))
            frontier = materialize(
                join_on_member(new_members.rows)
                .select("group")
                .distinct()
                .join(frontier, "group", "anti")
            )
        else:
            unvisited_links = materialize(
                join_lookup(links, union_by_name(levels), "member", "left_anti")
            )
            levels.append(
                _search_components_locally(
                    unvisited_links, frontier, LEVELS_BEFORE_SPLITTING + 1
                )
            )
    return (
        links.select("member").distinct().join(union_by_name(levels), "member", "left")
    )


def _search_components_locally(
    links: DataFrame, frontier: DataFrame, distance: int
) -> DataFrame:
    """Compute distances within each connected component of ``links`` that contains a frontier group."""
    flagged_links = join_lookup(
        links, with_literal_columns(frontier, on_frontier=True), "group", "left"
    ).fillna({"on_frontier": False})
    component_links = materialize(
        join_lookup(flagged_links, connected_members(links), "member")
    )
    is_large = (F.count("*") > MAX_LINKS_PER_TASK).alias("is_large")
    reachable_components = (
        component_links.groupBy("component")
        .agg(is_large, F.bool_or("on_frontier").alias("touched"))
        .filter("touched")
    )
    reachable_links = stage(
        join_lookup(component_links, reachable_components, "component"),
        large=F.count_if("is_large"),
    )

    small_components = reachable_links.rows.filter(~F.col("is_large")).groupBy(
        "component"
    )
    local_distances = small_components.applyInArrow(
        lambda component: compute_bfs_distances(component, distance),
        "member bigint, distance bigint",
    )
    if not reachable_links.measures["large"]:
        return local_distances
    return local_distances.unionByName(
        _search_by_shortcuts(reachable_links.rows.filter("is_large"), distance)
    )


def _search_by_shortcuts(links: DataFrame, distance: int) -> DataFrame:
    """Compute distances using shortcut edges. Groups are also nodes, so each member-to-member hop is two edges."""
    member = F.col("member").cast("bigint") * 2
    group = F.col("group").cast("bigint") * 2 + 1
    source_edges = links.filter("on_frontier").select(
        F.lit(SOURCE), member, F.lit(2 * distance)
    )
    lengths = shortest_path_lengths(
        links.select(group, member, F.lit(1))
        .union(source_edges)
        .toDF("node", "other", "length")
    )
    members = lengths.filter(F.col("node").bitwiseAND(1) == 0)
    return members.select(
        F.shiftright("node", 1).alias("member"),
        F.shiftright("length", 1).alias("distance"),
    )

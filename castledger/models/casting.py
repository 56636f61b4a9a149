"""Recommend actors to directors based on casting history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castledger.operators.communities import detect_member_communities
from castledger.operators.joins import join_in_tiles, join_lookup
from castledger.operators.ordering import explode_range, rank_within_key
from castledger.operators.rows import (
    with_literal_columns,
    union_by_name,
    top_n_per_group,
)
from castledger.operators.stages import materialize

# Sentinel id for the global actor ranking. Real communities are labelled by 32-bit director ids.
_GLOBAL_COMMUNITY_ID = 2**62


def get_director_actor_pairs(
    directions: DataFrame, credits: DataFrame, actors: DataFrame
) -> DataFrame:
    """Each ``director_id, actor_id`` once, for the directors and those of ``actors`` who share a film."""
    actor_credits = materialize(
        join_lookup(credits, actors.select("actor_id"), "actor_id", "left_semi")
    )
    return (
        join_in_tiles(materialize(directions), actor_credits, "id")
        .select("director_id", "actor_id")
        .distinct()
    )


def suggest_actors(pairs: DataFrame, limit: int = 10) -> DataFrame:
    """For each director in ``pairs``, recommend the top ``limit`` actors they haven't worked with.

    Directors who cast the same actors form a community (``scene``). Candidates are ranked by popularity in the
    director's community, then by overall popularity. No cross join is needed: for a director who has worked with
    n actors, the top n + ``limit`` entries of a ranking are guaranteed to include enough new ones.
    """
    pairs = materialize(pairs)
    edges = pairs.select(
        F.col("actor_id").alias("group"), F.col("director_id").alias("member")
    )
    communities = detect_member_communities(edges).toDF("director_id", "scene")

    depths = pairs.groupBy("director_id").agg((F.count("*") + limit).alias("depth"))
    ranking_depths = depths.join(communities, "director_id").withColumn(
        "scene", F.explode(F.array("scene", F.lit(_GLOBAL_COMMUNITY_ID)))
    )
    candidates = join_lookup(
        explode_range(ranking_depths, "depth", "rank"),
        _rank_actors_by_community(pairs, communities),
        ["scene", "rank"],
    )
    new_candidates = (
        candidates.groupBy("director_id", "actor_id")
        .agg(
            F.min(F.when(F.col("scene") != _GLOBAL_COMMUNITY_ID, F.col("rank"))).alias(
                "scene_rank"
            ),
            F.min("rank").alias("rank"),
        )
        .join(pairs, ["director_id", "actor_id"], "left_anti")
    )
    recommendations = top_n_per_group(
        new_candidates,
        ["director_id"],
        [F.asc_nulls_last("scene_rank"), F.asc("rank")],
        limit,
    )
    return recommendations.select("director_id", "place", "actor_id")


def _rank_actors_by_community(pairs: DataFrame, communities: DataFrame) -> DataFrame:
    """Return ``scene, rank, actor_id``, ranking actors by director count within each community and globally."""
    global_counts = pairs.groupBy("actor_id").agg(F.count("*").alias("demand"))
    community_counts = (
        join_lookup(pairs, communities, "director_id")
        .groupBy("scene", "actor_id")
        .count()
    )
    all_counts = union_by_name(
        [
            join_lookup(community_counts, global_counts, "actor_id"),
            with_literal_columns(global_counts, scene=_GLOBAL_COMMUNITY_ID),
        ]
    )
    ranked = rank_within_key(
        materialize(all_counts), "scene", F.desc("count"), F.desc("demand"), "actor_id"
    )
    return materialize(ranked.select("scene", "rank", "actor_id"))

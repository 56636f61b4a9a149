"""Per-actor graph metrics: connected components, distances, centrality and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castledger.catalogue import to_graph_links, with_female_flag
from castledger.operators.communities import detect_member_communities
from castledger.operators.components import connected_members
from castledger.operators.distances import compute_member_distances
from castledger.operators.joins import join_lookup
from castledger.operators.stages import materialize
from castledger.operators.walks import compute_pagerank


def find_actor_components(credits: DataFrame) -> DataFrame:
    """Return each actor's connected component, identified by its minimum actor id, and the component's size."""
    actors = connected_members(to_graph_links(credits, "actor_id")).toDF(
        "actor_id", "label"
    )
    component_stats = actors.groupBy("label").agg(
        F.min("actor_id").alias("component"), F.count("*").alias("component_size")
    )
    return join_lookup(actors, component_stats, "label").drop("label")


def compute_female_director_distances(
    credits: DataFrame, crews: DataFrame
) -> DataFrame:
    """Return each actor's ``degree``: 1 if directed by a woman, 2 for their co-stars, etc., or null if unreachable."""
    female_directed_films = crews.filter(F.col("female_directors") > 0).select(
        F.col("id").alias("group")
    )
    return compute_member_distances(
        to_graph_links(credits, "actor_id"), female_directed_films
    ).toDF("actor_id", "degree")


def influence(
    credits: DataFrame,
    female_actors: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compute each actor's PageRank in the network of shared films, normalised to a mean of 1."""
    ranks = compute_pagerank(
        to_graph_links(credits, "actor_id"), damping, tolerance
    ).toDF("actor_id", "influence")
    return with_female_flag(ranks, female_actors, "actor_id").select(
        "actor_id", "female", "influence"
    )


def detect_actor_communities(
    credits: DataFrame, female_actors: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return each actor's community, identified by its minimum actor id, with its size and female share."""
    labels = detect_member_communities(
        to_graph_links(credits, "actor_id"), tolerance
    ).toDF("actor_id", "label")
    actors = materialize(with_female_flag(labels, female_actors, "actor_id"))
    community_stats = actors.groupBy("label").agg(
        F.min("actor_id").alias("community"),
        F.count("*").alias("community_size"),
        F.count_if("female").alias("female_actors"),
        F.avg(F.col("female").cast("int")).alias("female_share"),
    )
    return join_lookup(actors, community_stats, "label").drop("label")

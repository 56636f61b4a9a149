"""Frequent collaborators and films with similar casts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castledger.catalogue import to_graph_links
from castledger.operators.partners import find_frequent_pairs
from castledger.operators.similar_groups import find_similar_groups


def find_costars(credits: DataFrame, min_films: int = 3) -> DataFrame:
    """Find actor pairs sharing at least ``min_films`` films, with the Jaccard similarity of their filmographies."""
    shared = F.col("shared")
    return find_frequent_pairs(
        to_graph_links(credits, "actor_id"), None, min_films
    ).select(
        F.col("member_a").alias("actor_a"),
        F.col("member_b").alias("actor_b"),
        shared.alias("shared_films"),
        (shared / (F.col("total_a") + F.col("total_b") - shared)).alias("overlap"),
    )


def find_partnerships(
    directions: DataFrame, credits: DataFrame, min_films: int = 3
) -> DataFrame:
    """Find director-actor pairs sharing at least ``min_films`` films, with those films' share of each filmography."""
    shared = F.col("shared")
    return find_frequent_pairs(
        to_graph_links(directions, "director_id"),
        to_graph_links(credits, "actor_id"),
        min_films,
    ).select(
        F.col("member_a").alias("director_id"),
        F.col("member_b").alias("actor_id"),
        shared.alias("shared_films"),
        (shared / F.col("total_a")).alias("director_share"),
        (shared / F.col("total_b")).alias("actor_share"),
    )


def find_films_with_similar_casts(
    credits: DataFrame, threshold: Fraction = Fraction(3, 5), min_cast: int = 5
) -> DataFrame:
    """Find all film pairs whose casts have a Jaccard similarity of at least ``threshold``."""
    similar_pairs = find_similar_groups(
        to_graph_links(credits, "actor_id"), threshold, min_cast
    )
    return similar_pairs.withColumnsRenamed(
        {"group_a": "id_a", "group_b": "id_b", "shared": "shared_actors"}
    )

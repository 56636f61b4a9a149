"""Entry points that run each network analysis on the raw inputs in a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castledger.catalogue import Catalogue
from castledger.network import pairs, standing
from castledger.operators.stages import frees_stages


@frees_stages
def costar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the actors who appear together in three or more films."""
    return pairs.find_costars(Catalogue(spark, folder).credits)


@frees_stages
def director_actor_partnerships(spark: SparkSession, folder: str) -> DataFrame:
    """Find the directors and actors who have made three or more films together."""
    catalogue = Catalogue(spark, folder)
    return pairs.find_partnerships(catalogue.directions, catalogue.credits)


@frees_stages
def similar_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Find films with nearly the same cast: sequels, recuts and duplicate entries."""
    return pairs.find_films_with_similar_casts(Catalogue(spark, folder).credits)


@frees_stages
def collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of actors linked by shared films."""
    return standing.find_actor_components(Catalogue(spark, folder).castings)


@frees_stages
def degrees_of_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each actor's degrees of separation from a female director."""
    catalogue = Catalogue(spark, folder)
    return standing.compute_female_director_distances(
        catalogue.credits, catalogue.crews
    )


@frees_stages
def actor_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each actor's PageRank centrality in the casting network."""
    catalogue = Catalogue(spark, folder)
    return standing.influence(catalogue.credits, catalogue.female_actors)


@frees_stages
def collaboration_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect actor communities and compute the female share of each."""
    catalogue = Catalogue(spark, folder)
    return standing.detect_actor_communities(catalogue.credits, catalogue.female_actors)

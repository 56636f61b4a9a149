"""Entry points that fit each model to the raw inputs in a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castledger.catalogue import Catalogue
from castledger.models.actor_types import cluster_actors
from castledger.models.casting import suggest_actors, get_director_actor_pairs
from castledger.models.gaps import (
    get_latest_film_attributes,
    predict_genre_ids,
    predict_scores,
)
from castledger.models.holdout import is_held_out
from castledger.models.trends import forecast_shares, fit_score_effects
from castledger.operators.stages import frees_stages
from castledger.reports.years import gender_shares
from castledger.schemas import MOVIES_TOPIC
from castledger.sources.snapshot import Snapshot


@frees_stages
def score_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress film scores on female representation among cast and directors, controlling for year."""
    catalogue = Catalogue(spark, folder)
    return fit_score_effects(catalogue.films, catalogue.casts, catalogue.crews)


@frees_stages
def forecast_female_share(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the trend in women's share of actors and directors, and project it ten years ahead."""
    snapshot = Snapshot(spark, folder)
    return forecast_shares(gender_shares(snapshot.raw_directors, snapshot.raw_actors))


@frees_stages
def predict_missing_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing film scores from year, genres, directors and cast."""
    catalogue = Catalogue(spark, folder)
    films = get_latest_film_attributes(catalogue.snapshot.messages(MOVIES_TOPIC))
    return predict_scores(
        films, catalogue.genres, catalogue.directions, catalogue.credits
    )


@frees_stages
def predict_missing_genre_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing main genres from title, listed genres and directors."""
    catalogue = Catalogue(spark, folder)
    films = get_latest_film_attributes(catalogue.snapshot.messages(MOVIES_TOPIC))
    return predict_genre_ids(films, catalogue.genres, catalogue.directions)


@frees_stages
def cluster_actors_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Group actors with enough credits into eight clusters by the genres of their films."""
    catalogue = Catalogue(spark, folder)
    return cluster_actors(catalogue.credits, catalogue.genres, catalogue.female_actors)


@frees_stages
def recommend_female_actors(spark: SparkSession, folder: str) -> DataFrame:
    """For each director, recommend ten female actors they haven't worked with."""
    return suggest_actors(_load_female_actor_pairs(spark, folder))


@frees_stages
def rehearse_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Generate recommendations with a fifth of the known pairs held out, so recall can be measured on those pairs."""
    pairs = _load_female_actor_pairs(spark, folder)
    return suggest_actors(
        pairs.filter(~is_held_out(F.col("director_id") + F.col("actor_id")))
    )


def _load_female_actor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    catalogue = Catalogue(spark, folder)
    return get_director_actor_pairs(
        catalogue.directions, catalogue.credits, catalogue.female_actors
    )

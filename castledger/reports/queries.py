"""Report queries that run on the raw inputs in a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castledger.catalogue import Catalogue, normalize_roles
from castledger.plans.cleaning import (
    ACTOR_COUNT,
    DIRECTOR_COUNT,
    female_count,
    count_women_per_year,
)
from castledger.reports import careers, films, sketches, years
from castledger.schemas import ROLES_TOPIC
from castledger.sources.snapshot import Snapshot
from castledger.sources.warehouse import FolderWarehouse, Warehouse


def female_actors_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count female actors per year, sorted by descending count."""
    return count_women_per_year(
        Snapshot(spark, folder).raw_actors, ACTOR_COUNT
    ).orderBy(F.desc(ACTOR_COUNT))


def female_directors_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count female directors per year, sorted by descending count."""
    return count_women_per_year(
        Snapshot(spark, folder).raw_directors, DIRECTOR_COUNT
    ).orderBy(F.desc(DIRECTOR_COUNT))


def female_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of women among each year's listed actors and directors."""
    snapshot = Snapshot(spark, folder)
    return years.gender_shares(snapshot.raw_directors, snapshot.raw_actors)


def female_count_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare female director and female actor counts over time."""
    snapshot = Snapshot(spark, folder)
    return years.count_trend(female_count(snapshot.raw_directors, snapshot.raw_actors))


def film_facts(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the film_facts table: one row per film with its genres and its cast and director counts."""
    catalogue = Catalogue(spark, folder)
    table = (warehouse or FolderWarehouse.scratch(spark)).ensure(films.FILM_FACTS)
    table.replace(
        films.build_film_facts(
            catalogue.films, catalogue.genres, catalogue.casts, catalogue.crews
        )
    )
    return table.read()


def female_cast_by_genre_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Compute women's share of acting credits by genre and decade, with subtotals."""
    catalogue = Catalogue(spark, folder)
    return films.cast_shares_by_genre(
        catalogue.films, catalogue.genres, catalogue.casts
    )


def casting_by_director_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the female cast share of films with and without a female director, by decade."""
    catalogue = Catalogue(spark, folder)
    return films.cast_shares_by_direction(
        catalogue.films, catalogue.casts, catalogue.crews
    )


def score_by_director_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Compare film counts and scores by director gender for each decade."""
    catalogue = Catalogue(spark, folder)
    return films.scores_by_direction(catalogue.films, catalogue.crews)


def score_by_female_cast_share(spark: SparkSession, folder: str) -> DataFrame:
    """Group films into bands by female cast share and compute each band's mean score."""
    catalogue = Catalogue(spark, folder)
    return films.scores_by_cast_share(catalogue.films, catalogue.casts)


def genre_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Track each genre's share of the year's films, and how many of them women directed."""
    catalogue = Catalogue(spark, folder)
    return films.genre_shares(catalogue.dated_genres, catalogue.crews)


def top_films_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """List the top 10 films by score for each genre and decade."""
    catalogue = Catalogue(spark, folder)
    return films.top_films_by_score(catalogue.films, catalogue.genres)


def top_female_directors(spark: SparkSession, folder: str) -> DataFrame:
    """List the top 100 female directors by mean film score."""
    catalogue = Catalogue(spark, folder)
    return careers.top_directors_by_score(
        catalogue.films, catalogue.directions, catalogue.female_directors
    )


def top_female_actors_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """List the top 10 female actors by film count for each year."""
    catalogue = Catalogue(spark, folder)
    return careers.top_actors_by_film_count(
        catalogue.films, catalogue.credits, catalogue.female_actors
    )


def actor_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each actor's career: span, film count, longest gap and longest streak of active years."""
    catalogue = Catalogue(spark, folder)
    return careers.career_summaries(
        catalogue.films, catalogue.credits, catalogue.female_actors
    )


def debut_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the retention of women and other actors by debut cohort."""
    catalogue = Catalogue(spark, folder)
    return careers.cohort_retention(
        catalogue.films, catalogue.credits, catalogue.female_actors
    )


def director_track_record(spark: SparkSession, folder: str) -> DataFrame:
    """For each director and film, report the prior film count, prior mean score and years since last active."""
    catalogue = Catalogue(spark, folder)
    return careers.track_records(
        catalogue.films, catalogue.directions, catalogue.female_directors
    )


def top_roles_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """List the 50 most frequent role names for women and for other actors, to show typecasting."""
    catalogue = Catalogue(spark, folder)
    roles = normalize_roles(catalogue.snapshot.messages(ROLES_TOPIC), "id", "actor_id")
    return careers.typical_roles(roles, catalogue.female_actors)


def approx_distinct_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct actors and distinct female actors per genre and year."""
    catalogue = Catalogue(spark, folder)
    return sketches.distinct_actors(
        catalogue.credits, catalogue.dated_genres, catalogue.female_actors
    )


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate score quantiles per genre, for box plots."""
    catalogue = Catalogue(spark, folder)
    return sketches.score_quantiles(catalogue.films, catalogue.genres)


def approx_frequent_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent role names in the roles topic."""
    return sketches.frequent_roles(
        normalize_roles(Snapshot(spark, folder).messages(ROLES_TOPIC))
    )

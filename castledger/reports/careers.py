"""Actor and director career reports. Windows run over each person's yearly aggregates, never over film-level rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castledger.catalogue import filter_dated_films, with_female_flag
from castledger.functions.numbers import decade_of
from castledger.operators.joins import join_lookup
from castledger.operators.rows import top_n_per_group
from castledger.operators.stages import materialize


def _join_dated_films(credits: DataFrame, films: DataFrame) -> DataFrame:
    """Add the film's ``year`` and ``score`` to acting or directing credits, keeping only films with a known year."""
    return join_lookup(
        credits, filter_dated_films(films).select("id", "year", "score"), "id"
    )


def _aggregate_per_year(dated_credits: DataFrame, person_key: str) -> DataFrame:
    return dated_credits.groupBy(person_key, "year").agg(
        F.count("*").alias("films"), F.sum("score").alias("score_sum")
    )


def top_directors_by_score(
    films: DataFrame,
    directions: DataFrame,
    directors: DataFrame,
    limit: int = 100,
    min_films: int = 3,
) -> DataFrame:
    """Return the top ``directors`` by mean film score. A co-directed film counts fully for each director."""
    sort_order = [F.desc("mean_score"), F.desc("films"), F.asc("director_id")]
    top_directors = (
        join_lookup(directions, films.select("id", "score"), "id")
        .groupBy("director_id")
        .agg(F.count("*").alias("films"), F.avg("score").alias("mean_score"))
        .filter(F.col("films") >= min_films)
        .join(directors, "director_id")
        .orderBy(*sort_order)
        .limit(limit)
    )
    return top_n_per_group(top_directors, [], sort_order, limit).select(
        "place", "director_id", "name", "films", "mean_score"
    )


def top_actors_by_film_count(
    films: DataFrame, credits: DataFrame, actors: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``actors`` by film count for each year."""
    yearly_counts = _aggregate_per_year(
        _join_dated_films(credits, films), "actor_id"
    ).join(actors, "actor_id")
    top_actors = top_n_per_group(
        yearly_counts, ["year"], [F.desc("films"), F.asc("actor_id")], limit
    )
    return top_actors.select("year", "place", "actor_id", "name", "films")


def career_summaries(
    films: DataFrame, credits: DataFrame, female_actors: DataFrame
) -> DataFrame:
    """Return each actor's film count, mean score, career span, longest gap and longest streak of active years."""
    actor_window = Window.partitionBy("actor_id").orderBy("year")
    year = F.col("year")
    run_start = F.max(F.when(~F.col("idle_years").eqNullSafe(0), year)).over(
        actor_window
    )
    careers = (
        _aggregate_per_year(_join_dated_films(credits, films), "actor_id")
        .withColumn("idle_years", year - F.lag(year).over(actor_window) - 1)
        .withColumn("run_years", year - run_start + 1)
        .groupBy("actor_id")
        .agg(
            F.sum("films").alias("films"),
            (F.sum("score_sum") / F.sum("films")).alias("mean_score"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.coalesce(F.max("idle_years"), F.lit(0)).alias("longest_break"),
            F.max("run_years").alias("longest_run"),
        )
    )
    return with_female_flag(careers, female_actors, "actor_id").select(
        "actor_id", "female", *careers.columns[1:]
    )


def cohort_retention(
    films: DataFrame,
    credits: DataFrame,
    female_actors: DataFrame,
    horizons: Sequence[int] = (1, 5, 10, 20),
) -> DataFrame:
    """Compute the share of each debut-decade cohort that is still active ``horizon`` years after debut.

    An actor is eligible for a horizon only if the catalogue extends at least that many years past their debut.
    """
    career_spans = (
        _join_dated_films(credits, films)
        .groupBy("actor_id")
        .agg(F.min("year").alias("debut"), F.max("year").alias("last_year"))
    )
    horizon_year = F.col("debut") + F.col("horizon")
    return (
        with_female_flag(career_spans, female_actors, "actor_id")
        .withColumn("horizon", F.explode(F.lit(list(horizons)).cast("array<bigint>")))
        .filter(horizon_year <= films.agg(F.max("year")).scalar())
        .groupBy(decade_of(F.col("debut")).alias("debut_decade"), "female", "horizon")
        .agg(
            F.count("*").alias("eligible"),
            F.count_if(horizon_year <= F.col("last_year")).alias("retained"),
        )
        .withColumn("retention", F.col("retained") / F.col("eligible"))
    )


def track_records(
    films: DataFrame, directions: DataFrame, female_directors: DataFrame
) -> DataFrame:
    """For each director and film, return the count and mean score of earlier years' films, and years since the last."""
    dated_credits = materialize(_join_dated_films(directions, films))
    prior_years_window = (
        Window.partitionBy("director_id")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_stats = _aggregate_per_year(dated_credits, "director_id").select(
        "director_id",
        "year",
        F.coalesce(F.sum("films").over(prior_years_window), F.lit(0)).alias(
            "prior_films"
        ),
        (
            F.sum("score_sum").over(prior_years_window)
            / F.sum("films").over(prior_years_window)
        ).alias("prior_mean_score"),
        (F.col("year") - F.max("year").over(prior_years_window)).alias("years_waited"),
    )
    return join_lookup(
        dated_credits,
        with_female_flag(prior_stats, female_directors, "director_id"),
        ["director_id", "year"],
    ).select(
        "director_id",
        "id",
        "year",
        "female",
        "prior_films",
        "prior_mean_score",
        "years_waited",
    )


def typical_roles(
    roles: DataFrame, female_actors: DataFrame, limit: int = 50
) -> DataFrame:
    """Return the most frequent role names for women and for all other actors, with the group's share of each role."""
    role_counts = (
        with_female_flag(roles.distinct(), female_actors, "actor_id", hot_keys=True)
        .groupBy("role")
        .agg(F.count("*").alias("total"), F.count_if("female").alias("by_women"))
        .selectExpr(
            "role",
            "total",
            "stack(2, true, by_women, false, total - by_women) AS (female, times)",
        )
        .filter(F.col("times") > 0)
        .withColumn("group_share", F.col("times") / F.col("total"))
    )
    top_roles = top_n_per_group(
        role_counts, ["female"], [F.desc("times"), F.asc("role")], limit
    )
    return top_roles.select("female", "place", "role", "times", "group_share")

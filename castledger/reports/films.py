"""Reports on films and genres. Casts and crews are pre-aggregated to one row per film, so the joins are not skewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from castledger.catalogue import filter_dated_films
from castledger.operators.rows import top_n_per_group
from castledger.schemas import BIGINT, DOUBLE, STRING, TableSpec, schema_of

FILM_FACTS = TableSpec(
    "film_facts",
    schema_of(
        id=BIGINT,
        title=STRING,
        year=BIGINT,
        score=DOUBLE,
        genres=ArrayType(STRING),
        cast_size=BIGINT,
        female_cast=BIGINT,
        director_count=BIGINT,
        female_directors=BIGINT,
    ),
)


def _genre_lists(genres: DataFrame) -> DataFrame:
    return genres.groupBy("id").agg(
        F.sort_array(F.collect_set("genre")).alias("genres")
    )


def _credit_aggregates() -> list[Column]:
    credits = F.sum("cast_size")
    female_credits = F.sum("female_cast")
    return [
        F.count("*").alias("films"),
        credits.alias("credits"),
        female_credits.alias("female_credits"),
        (female_credits / credits).alias("female_share"),
    ]


def build_film_facts(
    films: DataFrame, genres: DataFrame, casts: DataFrame, crews: DataFrame
) -> DataFrame:
    """Build one denormalized row per film. All four inputs are aggregated by ``id``, so the joins add no shuffle."""
    return (
        films.join(_genre_lists(genres), "id", "left")
        .join(casts, "id", "left")
        .join(crews, "id", "left")
        .withColumn("genres", F.coalesce("genres", F.array()))
        .fillna(0, ["cast_size", "female_cast", "director_count", "female_directors"])
        .select(*FILM_FACTS.columns)
    )


def cast_shares_by_genre(
    films: DataFrame, genres: DataFrame, casts: DataFrame
) -> DataFrame:
    """Compute women's share of credits by genre and decade. A null in either column marks a subtotal.

    Each film is exploded into one row per genre plus a null-genre row, so that it counts once in every total.
    """
    return (
        filter_dated_films(films)
        .join(casts, "id")
        .join(_genre_lists(genres), "id")
        .withColumn(
            "genre", F.explode(F.array_append("genres", F.lit(None).cast("string")))
        )
        .groupingSets([["genre", "decade"], ["genre"]], "genre", "decade")
        .agg(*_credit_aggregates())
    )


def cast_shares_by_direction(
    films: DataFrame, casts: DataFrame, crews: DataFrame
) -> DataFrame:
    """Compute women's share of credits per decade, for films with and without a female director."""
    female_directed = (F.col("female_directors") > 0).alias("female_directed")
    return (
        filter_dated_films(films)
        .join(casts, "id")
        .join(crews, "id")
        .groupBy("decade", female_directed)
        .agg(*_credit_aggregates())
    )


def scores_by_direction(films: DataFrame, crews: DataFrame) -> DataFrame:
    """Compute film counts and score statistics per decade, by whether all, some or none of the directors are women.

    The exact median is computed from a histogram, so the windows process one row per distinct score, not per film.
    """
    directed_by = (
        F.when(F.col("director_count").isNull(), "unknown")
        .when(F.col("female_directors") == F.col("director_count"), "female")
        .when(F.col("female_directors") > 0, "mixed")
        .otherwise("other")
    )
    histogram = (
        filter_dated_films(films)
        .join(crews, "id", "left")
        .groupBy("decade", directed_by.alias("directed_by"), "score")
    )
    group_window = Window.partitionBy("decade", "directed_by")
    score = F.col("score")
    cumulative_count = F.col("films_so_far")
    group_count = F.col("films")
    lower_median = F.min(F.when(2 * cumulative_count >= group_count, score))
    upper_median = F.min(F.when(2 * cumulative_count > group_count, score))
    return (
        histogram.count()
        .withColumn("films", F.sum("count").over(group_window))
        .withColumn("films_so_far", F.sum("count").over(group_window.orderBy("score")))
        .groupBy("decade", "directed_by", "films")
        .agg(
            (F.sum(score * F.col("count")) / group_count).alias("mean_score"),
            ((lower_median + upper_median) / 2).alias("median_score"),
        )
        .withColumn(
            "decade_share",
            group_count / F.sum("films").over(Window.partitionBy("decade")),
        )
        .select(
            "decade",
            "directed_by",
            "films",
            "decade_share",
            "mean_score",
            "median_score",
        )
    )


def scores_by_cast_share(films: DataFrame, casts: DataFrame) -> DataFrame:
    """Aggregate films into 10% bands of female cast share, where band 10 is an all-female cast."""
    band = F.expr("10 * female_cast DIV cast_size").alias("band")
    return (
        films.join(casts, "id")
        .groupBy(band)
        .agg(
            F.count("*").alias("films"),
            F.avg("score").alias("mean_score"),
            F.avg("cast_size").alias("mean_cast"),
        )
    )


def genre_shares(dated_genres: DataFrame, crews: DataFrame) -> DataFrame:
    """Compute each genre's yearly film count, share of that year's films, and count with a female director."""
    year_totals = dated_genres.groupBy("year").agg(
        F.count_distinct("id").alias("year_films")
    )
    return (
        dated_genres.join(crews, "id", "left")
        .groupBy("year", "genre")
        .agg(
            F.count("*").alias("films"),
            F.count_if(F.col("female_directors") > 0).alias("female_directed"),
        )
        .join(year_totals, "year")
        .withColumn("year_share", F.col("films") / F.col("year_films"))
        .select("year", "genre", "films", "year_share", "female_directed")
    )


def top_films_by_score(
    films: DataFrame, genres: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top films by score for each genre and decade. A film is ranked in each of its genres."""
    top_films = top_n_per_group(
        filter_dated_films(films).join(genres, "id"),
        ["genre", "decade"],
        [F.desc("score"), F.asc("id")],
        limit,
    )
    return top_films.select("genre", "decade", "place", "id", "title", "year", "score")

"""Parse the string columns of the CSV exports into typed rows. All transforms support batch and streaming input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castledger.functions.numbers import parse_as
from castledger.functions.text import empty_as_null, full_name
from castledger.operators.rows import (
    with_pushdown_barrier,
    with_literal_columns,
    union_by_name,
)
from castledger.schemas import BIGINT, FEMALE

DIRECTOR_COUNT = "Count_Female_directors"
ACTOR_COUNT = "Count_Female_actors"


def integer_field(name: str) -> Column:
    """Leniently parse an export's id or year column as an integer."""
    return parse_as(F.col(name), BIGINT).alias(name)


def text_field(name: str) -> Column:
    """Return an export's string column with empty strings converted to null."""
    return empty_as_null(F.col(name)).alias(name)


def person_name() -> Column:
    """Build the ``name`` column of a people export; null if the first or last name is missing."""
    return full_name(text_field("first_name"), text_field("last_name")).alias("name")


def parse_people(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse every row of a people export into ``id, name, year, gender``, followed by ``extra_columns``."""
    return raw_df.select(
        integer_field("id"),
        person_name(),
        integer_field("year"),
        text_field("gender"),
        *extra_columns,
    )


def filter_by_gender(raw_df: DataFrame, gender: str = FEMALE) -> DataFrame:
    """Return the parsed rows that match the gender code exactly, including rows without a name."""
    return parse_people(raw_df.filter(F.col("gender") == gender))


def clean_people(raw_df: DataFrame, gender: str = FEMALE) -> DataFrame:
    """Return the rows for ``actors`` or ``directors``: people of the given gender with a first and last name.

    Duplicates and rows with an unparseable id or year are kept.
    """
    return filter_by_gender(raw_df, gender).dropna(subset=["name"])


def clean_genres(raw_df: DataFrame) -> DataFrame:
    """Return the rows for ``movies_genres``: ``id, genre, year`` of every row with a non-empty genre."""
    return raw_df.filter(F.col("genre") != "").select(
        integer_field("id"), "genre", integer_field("year")
    )


def count_women_per_year(raw_df: DataFrame, count_column: str) -> DataFrame:
    """Count the female rows of a people export per year. Missing and unparseable years are grouped under null."""
    return (
        filter_by_gender(raw_df).groupBy("year").agg(F.count("*").alias(count_column))
    )


def union_female_rows(raw_directors: DataFrame, raw_actors: DataFrame) -> DataFrame:
    """Union the female rows of both people exports, adding an ``is_director`` flag."""
    directors = with_literal_columns(filter_by_gender(raw_directors), is_director=True)
    actors = with_literal_columns(filter_by_gender(raw_actors), is_director=False)
    return with_pushdown_barrier(union_by_name([directors, actors]), "year")


def female_tallies(raw_directors: DataFrame, raw_actors: DataFrame) -> DataFrame:
    """Count female directors and actors for every year in either export, in a single aggregation.

    Counts are of rows rather than distinct people and include rows without a name, so they can't be
    derived from the stored ``directors`` and ``actors`` tables.
    """
    is_director = F.col("is_director")
    return (
        union_female_rows(raw_directors, raw_actors)
        .groupBy("year")
        .agg(
            F.count_if(is_director).alias(DIRECTOR_COUNT),
            F.count_if(~is_director).alias(ACTOR_COUNT),
        )
    )


def filter_reportable_years(yearly_counts: DataFrame) -> DataFrame:
    """Return the rows for ``female_count``: non-null years with both female directors and female actors."""
    return yearly_counts.filter(
        F.col("year").isNotNull()
        & (F.col(DIRECTOR_COUNT) > 0)
        & (F.col(ACTOR_COUNT) > 0)
    )


def female_count(raw_directors: DataFrame, raw_actors: DataFrame) -> DataFrame:
    """Count female directors and female actors for each year that has both."""
    return filter_reportable_years(female_tallies(raw_directors, raw_actors))

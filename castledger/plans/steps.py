"""Individual load steps, each run on a snapshot folder, for tracing where a row is changed or dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castledger.functions.numbers import to_float, to_int
from castledger.operators.rows import drop_missing
from castledger.plans.cleaning import (
    ACTOR_COUNT,
    DIRECTOR_COUNT,
    clean_genres,
    clean_people,
    integer_field,
    person_name,
    count_women_per_year,
)
from castledger.plans.parsing import (
    parse_accepted_messages,
    field_text,
    parse_messages,
    with_fields,
)
from castledger.schemas import (
    DIRECTORS,
    DIRECTORS_TOPIC,
    FEMALE,
    GENRE_COLUMNS,
    MOVIES,
    MOVIES_TOPIC,
    ROLES_TOPIC,
)
from castledger.sources.snapshot import Snapshot
from castledger.sources.tables import conform_to_schema
from castledger.sources.warehouse import FolderWarehouse


def directors_without_row_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the directors export without the row number columns added by its exporter."""
    return Snapshot(spark, folder).raw_directors.drop("_c0", "index")


def needed_genre_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the columns of the genres export that the load uses, in table order."""
    return Snapshot(spark, folder).raw_genres.select(*GENRE_COLUMNS)


def matching_actor_rows(
    spark: SparkSession, folder: str, condition: str = f"gender = '{FEMALE}'"
) -> DataFrame:
    """Filter the actors export by a SQL condition, which defaults to the load's gender filter."""
    return Snapshot(spark, folder).raw_actors.filter(condition)


def director_rows_of_gender(
    spark: SparkSession, folder: str, gender: str = FEMALE
) -> DataFrame:
    """Filter the directors export to the rows that match a gender code exactly."""
    return Snapshot(spark, folder).raw_directors.filter(F.col("gender") == gender)


def actor_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each actor's first name, last name and derived full name."""
    return Snapshot(spark, folder).raw_actors.select(
        "first_name", "last_name", person_name()
    )


def actor_year_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each actor's raw year string and its parsed 32-bit integer value."""
    year = F.col("year")
    return Snapshot(spark, folder).raw_actors.select(
        year.alias("text"), to_int(year).alias("year")
    )


def typed_actor_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unfiltered actors export with id and year parsed in place and the full name added."""
    typed_columns = {
        "id": integer_field("id"),
        "year": integer_field("year"),
        "name": person_name(),
    }
    return Snapshot(spark, folder).raw_actors.withColumns(typed_columns)


def genres_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned genres sorted by movie id, nulls first."""
    return clean_genres(Snapshot(spark, folder).raw_genres).orderBy("id")


def genre_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cleaned genre rows per genre and year; unparseable years are grouped under null."""
    genres = clean_genres(Snapshot(spark, folder).raw_genres)
    return genres.groupBy("genre", "year").agg(F.count("*").alias("row_count"))


def largest_genre_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts per genre and year in descending order."""
    return genre_row_counts(spark, folder).orderBy(F.desc("row_count"))


def joined_yearly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Join the separate director and actor counts on year; the result must match female_count."""
    snapshot = Snapshot(spark, folder)
    director_counts = count_women_per_year(snapshot.raw_directors, DIRECTOR_COUNT)
    return director_counts.join(
        count_women_per_year(snapshot.raw_actors, ACTOR_COUNT), "year"
    )


def movie_message_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each movie message into one row per field, with its position."""
    split_df = with_fields(Snapshot(spark, folder).messages(MOVIES_TOPIC))
    return split_df.select(
        "msg_offset", F.posexplode("fields").alias("position", "field")
    )


def role_message_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw string fields of each role message, with nulls where a message has too few fields."""
    text_columns = [
        field_text(ROLES_TOPIC, name).alias(name) for name in ROLES_TOPIC.fields
    ]
    return with_fields(Snapshot(spark, folder).messages(ROLES_TOPIC)).select(
        "msg_offset", *text_columns
    )


def score_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie message's raw score string and its parsed 32-bit float value."""
    raw_score = field_text(MOVIES_TOPIC, "score")
    split_df = with_fields(Snapshot(spark, folder).messages(MOVIES_TOPIC))
    return split_df.select(
        "msg_offset", raw_score.alias("text"), to_float(raw_score).alias("score")
    )


def messages_with_director(spark: SparkSession, folder: str) -> DataFrame:
    """Return the director messages that have a parseable director_id."""
    parsed_df = parse_messages(
        Snapshot(spark, folder).messages(DIRECTORS_TOPIC), DIRECTORS_TOPIC
    )
    return drop_missing(parsed_df, "director_id").select(
        "msg_offset", *DIRECTORS_TOPIC.fields
    )


def directions_by_film_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accepted director messages with id renamed to film_id, for joining to the directors table."""
    return messages_with_director(spark, folder).withColumnsRenamed({"id": "film_id"})


def movies_in_table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Conform the scored movie messages to the movies schema; messages don't supply the index column."""
    return conform_to_schema(
        parse_accepted_messages(
            Snapshot(spark, folder).messages(MOVIES_TOPIC), MOVIES_TOPIC
        ),
        MOVIES,
    )


def appended_directors(spark: SparkSession, folder: str) -> DataFrame:
    """Append the initial and then the incremental directors export to a scratch table, and read it back."""
    snapshot = Snapshot(spark, folder)
    table = FolderWarehouse.scratch(spark).ensure(DIRECTORS)
    for export in (snapshot.raw_directors, snapshot.later_directors):
        table.append(clean_people(export))
    return table.read()

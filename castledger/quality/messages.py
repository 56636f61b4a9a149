"""Data quality checks and repairs for the message topics."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castledger.functions.messages import SEPARATOR, field_at
from castledger.functions.numbers import is_valid_score, parse_as
from castledger.functions.times import to_micros
from castledger.operators.ordering import with_preceding_max
from castledger.operators.rows import (
    drop_missing,
    with_literal_columns,
    union_by_name,
    top_n_per_group,
)
from castledger.plans.parsing import field_value, with_fields
from castledger.schemas import BIGINT, DOUBLE, MOVIES_TOPIC, Topic

# One micro-batch interval.
ALLOWED_LATENESS = timedelta(seconds=15)


def repair_film_messages(movie_messages: DataFrame) -> DataFrame:
    """Reparse movie messages whose title contains a separator, indexing the trailing fields from the end.

    Only repaired rows with a year, a genre and a valid score are returned. ``plain_score`` is the score
    as parsed by the regular load.
    """
    fields = F.col("fields")
    extra_field_count = F.size(fields) - len(MOVIES_TOPIC.fields)
    repaired_df = (
        with_fields(movie_messages)
        .filter(extra_field_count > 0)
        .select(
            "msg_offset",
            field_value(MOVIES_TOPIC, "id").alias("id"),
            F.array_join(F.slice(fields, 2, extra_field_count + 1), SEPARATOR).alias(
                "title"
            ),
            parse_as(field_at(fields, -3), BIGINT).alias("year"),
            parse_as(field_at(fields, -2), DOUBLE).alias("score"),
            parse_as(field_at(fields, -1), BIGINT).alias("genre_id"),
            field_value(MOVIES_TOPIC, "score").alias("plain_score"),
        )
    )
    return drop_missing(repaired_df, "year", "score", "genre_id").filter(
        is_valid_score(F.col("score"))
    )


def find_late_arrivals(
    messages_by_topic: Mapping[Topic, DataFrame],
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Find messages more than ``allowed_lateness`` behind the max event time at earlier offsets of their topic."""
    arrivals = union_by_name(
        with_literal_columns(df.drop("value"), topic=topic.name)
        for topic, df in messages_by_topic.items()
    )
    lateness = F.unix_micros("earlier_max") - F.unix_micros("msg_time")
    return (
        with_preceding_max(arrivals, "topic", "msg_offset", "msg_time")
        .filter(lateness > to_micros(allowed_lateness))
        .select("topic", "msg_offset", "msg_time", lateness.alias("late_micros"))
    )


def infer_genre_names(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Map each ``genre_id`` in the movie messages to the most frequent genre name among its movies."""
    movie_genre_ids = movies.select("id", "genre_id").dropna()
    totals = (
        movie_genre_ids.join(genres, "id", "left_semi")
        .groupBy("genre_id")
        .agg(F.count("*").alias("films"))
    )
    genre_counts = (
        movie_genre_ids.join(genres, "id")
        .groupBy("genre_id", "genre")
        .agg(F.count("*").alias("agreeing_films"))
    )
    top_genres = top_n_per_group(
        genre_counts, ["genre_id"], [F.desc("agreeing_films"), F.asc("genre")], 1
    )
    agreement = (F.col("agreeing_films") / F.col("films")).alias("agreement")
    return top_genres.join(totals, "genre_id").select(
        "genre_id", "genre", "films", "agreeing_films", agreement
    )


def count_resends(messages: DataFrame) -> DataFrame:
    """Return a single row counting a topic's messages as originals, retries and replays.

    A retry duplicates another message's payload and timestamp; a replay duplicates the payload with a new timestamp.
    """
    payload_counts = messages.groupBy("value").agg(
        F.count("*").alias("copies"), F.count_distinct("msg_time").alias("sends")
    )
    totals = payload_counts.agg(
        F.sum("copies").alias("messages"),
        F.count("*").alias("originals"),
        F.sum(F.col("copies") - F.col("sends")).alias("retries"),
        F.sum(F.col("sends") - 1).alias("replays"),
    )
    return totals.fillna(0)

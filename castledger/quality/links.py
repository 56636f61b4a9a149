"""Referential integrity checks between warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castledger.operators.rows import drop_missing, with_literal_columns, union_by_name
from castledger.plans.cleaning import clean_genres, parse_people
from castledger.plans.parsing import parse_accepted_messages, parse_messages
from castledger.schemas import DIRECTORS_TOPIC, FEMALE, MOVIES_TOPIC, ROLES_TOPIC, Topic
from castledger.sources.exports import Exports

# For each table, maps its foreign key columns to the table whose ``id`` they reference.
FOREIGN_KEYS = {
    "roles": {"id": "movies", "actor_id": "actors"},
    "movies_directors": {"id": "movies", "director_id": "directors"},
    "movies_genres": {"id": "movies"},
}


def audit_foreign_keys(
    exports: Exports, messages_by_topic: Mapping[Topic, DataFrame]
) -> DataFrame:
    """Count the stored rows and distinct ids of each foreign key by match status.

    The ``status`` is matched, filtered (the referenced row arrived but its load dropped it), unknown or null_id.
    Both sides are aggregated to one row per id before the join, and each input is read once.
    """
    dfs_by_table = {
        "roles": parse_accepted_messages(messages_by_topic[ROLES_TOPIC], ROLES_TOPIC),
        "movies_directors": parse_accepted_messages(
            messages_by_topic[DIRECTORS_TOPIC], DIRECTORS_TOPIC
        ),
        "movies_genres": clean_genres(exports.genres),
    }
    key_counts = (
        union_by_name(
            _explode_foreign_keys(df, table_name)
            for table_name, df in dfs_by_table.items()
        )
        .groupBy("link", "target", "id")
        .count()
    )
    status = (
        F.when(F.col("id").isNull(), "null_id")
        .when(F.col("is_stored"), "matched")
        .when(~F.col("is_stored"), "filtered")
        .otherwise("unknown")
    )
    return (
        key_counts.join(
            _get_target_ids(exports, messages_by_topic[MOVIES_TOPIC]),
            ["target", "id"],
            "left",
        )
        .groupBy("link", status.alias("status"))
        .agg(F.sum("count").alias("row_count"), F.count("id").alias("distinct_ids"))
    )


def _explode_foreign_keys(df: DataFrame, table_name: str) -> DataFrame:
    key_structs = [
        F.struct(
            F.lit(f"{table_name}.{column}").alias("link"),
            F.lit(target).alias("target"),
            F.col(column).alias("id"),
        )
        for column, target in FOREIGN_KEYS[table_name].items()
    ]
    return df.select(F.inline(F.array(*key_structs)))


def _get_target_ids(exports: Exports, movie_messages: DataFrame) -> DataFrame:
    """Return every id in the input of each referenced table, and whether any of its rows is stored."""
    person_is_stored = F.col("gender").eqNullSafe(FEMALE) & F.col("name").isNotNull()
    target_dfs = [
        with_literal_columns(
            parse_messages(movie_messages, MOVIES_TOPIC),
            target="movies",
            is_stored=F.col("score").isNotNull(),
        ),
        with_literal_columns(
            parse_people(exports.actors), target="actors", is_stored=person_is_stored
        ),
        with_literal_columns(
            parse_people(exports.directors),
            target="directors",
            is_stored=person_is_stored,
        ),
    ]
    target_ids = drop_missing(
        union_by_name(df.select("target", "id", "is_stored") for df in target_dfs), "id"
    )
    return target_ids.groupBy("target", "id").agg(
        F.bool_or("is_stored").alias("is_stored")
    )

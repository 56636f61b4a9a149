"""Deduplicated catalogue entities (films, credits and people) used by the analyses."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castledger.functions.numbers import decade_of, is_valid_score
from castledger.functions.text import empty_as_null, fold_text
from castledger.operators.joins import join_lookup
from castledger.operators.rows import drop_missing, latest_per_key
from castledger.plans.cleaning import clean_genres, filter_by_gender
from castledger.plans.parsing import parse_accepted_messages, parse_messages
from castledger.schemas import DIRECTORS_TOPIC, MOVIES_TOPIC, ROLES_TOPIC
from castledger.sources.locations import Location
from castledger.sources.snapshot import Snapshot

# Listed in dependency order.
PREPARED_ENTITIES = (
    "films",
    "credits",
    "directions",
    "genres",
    "dated_genres",
    "female_actors",
    "female_directors",
    "casts",
    "crews",
)


def get_score_revisions(movie_messages: DataFrame) -> DataFrame:
    """Return ``msg_offset`` and the topic's fields for movie messages with a valid score."""
    scored = parse_accepted_messages(movie_messages, MOVIES_TOPIC, "id").filter(
        is_valid_score(F.col("score"))
    )
    return scored.select("msg_offset", *MOVIES_TOPIC.fields)


def current_films(movie_messages: DataFrame) -> DataFrame:
    """Return the latest record with a valid score for each film."""
    return latest_per_key(get_score_revisions(movie_messages), "id", "msg_offset")


def filter_dated_films(films: DataFrame) -> DataFrame:
    """Keep films with a known year and add a ``decade`` column. Years 0 and -1 mean unknown."""
    return films.filter(F.col("year") > 0).withColumn(
        "decade", decade_of(F.col("year"))
    )


def castings(role_messages: DataFrame) -> DataFrame:
    """Return ``id, actor_id`` for every complete casting message, including duplicates."""
    return parse_accepted_messages(role_messages, ROLES_TOPIC, "id", "actor_id").select(
        "id", "actor_id"
    )


def normalize_roles(role_messages: DataFrame, *extra_required_cols: str) -> DataFrame:
    """Return ``id, actor_id, role`` for messages with a role, normalizing its case and whitespace."""
    parsed = parse_messages(role_messages, ROLES_TOPIC)
    normalized = parsed.select("id", "actor_id", fold_text(F.col("role")).alias("role"))
    return drop_missing(
        normalized.withColumn("role", empty_as_null(F.col("role"))),
        "role",
        *extra_required_cols,
    )


def directions(director_messages: DataFrame) -> DataFrame:
    """Return the distinct ``id, director_id`` pairs."""
    return (
        parse_accepted_messages(director_messages, DIRECTORS_TOPIC, "id")
        .select("id", "director_id")
        .distinct()
    )


def deduplicate_people(people: DataFrame, key: str) -> DataFrame:
    """Deduplicate typed people rows by id, keeping the minimum name and renaming ``id`` to ``key``."""
    return (
        drop_missing(people, "id")
        .groupBy(F.col("id").alias(key))
        .agg(F.min("name").alias("name"))
    )


def with_female_flag(
    df: DataFrame, women: DataFrame, key: str, hot_keys: bool = False
) -> DataFrame:
    """Add a boolean ``female`` column indicating whether the join key ``key`` has a match in ``women``.

    Set ``hot_keys`` to handle skew unless ``df`` has already been reduced to a few rows per person.
    """
    flags = women.select(key, F.lit(True).alias("female"))
    flagged = (
        join_lookup(df, flags, key, "left") if hot_keys else df.join(flags, key, "left")
    )
    return flagged.fillna({"female": False})


def count_people_per_film(
    links: DataFrame, women: DataFrame, key: str, total_col: str, female_col: str
) -> DataFrame:
    """Count the people linked to each film ``id`` and how many of them are women."""
    flagged = with_female_flag(links, women, key, hot_keys=True)
    return flagged.groupBy("id").agg(
        F.count("*").alias(total_col), F.count_if("female").alias(female_col)
    )


def to_graph_links(df: DataFrame, person_col: str) -> DataFrame:
    """Convert credits or directions to the graph operators' schema: film as ``group``, person as ``member``."""
    return df.select(F.col("id").alias("group"), F.col(person_col).alias("member"))


def _entity(derive: Callable[[Catalogue], DataFrame]) -> cached_property[DataFrame]:
    """Create a cached property that reads a materialized entity from the snapshot, or derives it if missing."""

    @wraps(derive)
    def read_or_derive(catalogue: Catalogue) -> DataFrame:
        location = catalogue.prepared_folder / derive.__name__
        return (
            location.spark.read.parquet(location.path)
            if location.exists()
            else derive(catalogue)
        )

    return cached_property(read_or_derive)


class Catalogue:
    """A snapshot's entities as lazy DataFrames. A person is female if any export row marks them as such."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.snapshot = Snapshot(spark, folder)
        self.prepared_folder = Location(spark, folder) / "prepared"

    @_entity
    def films(self) -> DataFrame:
        """Latest valid record per film: ``id, msg_offset, title, year, score, genre_id``."""
        return current_films(self.snapshot.messages(MOVIES_TOPIC))

    @cached_property
    def castings(self) -> DataFrame:
        """All ``id, actor_id`` pairs, for operations that are unaffected by duplicates."""
        return castings(self.snapshot.messages(ROLES_TOPIC))

    @_entity
    def credits(self) -> DataFrame:
        """Distinct ``id, actor_id`` pairs, regardless of how many roles the actor has in the film."""
        return self.castings.distinct()

    @_entity
    def directions(self) -> DataFrame:
        """Distinct ``id, director_id`` pairs."""
        return directions(self.snapshot.messages(DIRECTORS_TOPIC))

    @_entity
    def genres(self) -> DataFrame:
        """Distinct ``id, genre`` pairs."""
        return drop_missing(
            clean_genres(self.snapshot.raw_genres).select("id", "genre"), "id"
        ).distinct()

    @_entity
    def dated_genres(self) -> DataFrame:
        """Distinct ``id, genre, year`` rows. Years come from the genre export, which may list several per film."""
        cleaned = drop_missing(clean_genres(self.snapshot.raw_genres), "id", "year")
        return cleaned.filter(F.col("year") > 0).distinct()

    @_entity
    def female_actors(self) -> DataFrame:
        """One row per female actor: ``actor_id, name``."""
        return deduplicate_people(
            filter_by_gender(self.snapshot.raw_actors), "actor_id"
        )

    @_entity
    def female_directors(self) -> DataFrame:
        """One row per female director: ``director_id, name``."""
        return deduplicate_people(
            filter_by_gender(self.snapshot.raw_directors), "director_id"
        )

    @_entity
    def casts(self) -> DataFrame:
        """Cast counts for films with at least one credit: ``id, cast_size, female_cast``."""
        return count_people_per_film(
            self.credits, self.female_actors, "actor_id", "cast_size", "female_cast"
        )

    @_entity
    def crews(self) -> DataFrame:
        """Director counts for films with at least one director: ``id, director_count, female_directors``."""
        women = self.female_directors
        return count_people_per_film(
            self.directions, women, "director_id", "director_count", "female_directors"
        )


def prepare_snapshot(spark: SparkSession, folder: str) -> None:
    """Materialize the entities alongside the raw inputs so later queries can skip parsing and joining them.

    Each entity is written atomically, so an interrupted call is safe to retry. The raw inputs
    must not change afterwards.
    """
    for name in PREPARED_ENTITIES:
        catalogue = Catalogue(spark, folder)
        target = catalogue.prepared_folder / name
        if not target.exists():
            with catalogue.prepared_folder.draft() as staging_dir:
                getattr(catalogue, name).write.parquet(staging_dir.path)
                staging_dir.rename(target)

"""Schemas for the catalogue's export files, message topics and warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """The name and declared schema of a stored table."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def with_leading(self, *col_names: str) -> TableSpec:
        """Return a copy of this spec with the given BIGINT columns prepended."""
        return TableSpec(
            self.name,
            StructType(
                [*(StructField(name, BIGINT) for name in col_names), *self.schema]
            ),
        )


@dataclass(frozen=True)
class Topic:
    """A topic of ``;``-delimited messages and its target table.

    ``fields`` lists the message fields in order; their types come from the table schema.
    A message is loaded only if its ``required`` field can be parsed.
    """

    name: str
    fields: tuple[str, ...]
    required: str
    table: TableSpec


# The seven warehouse tables. Dashboards depend on these column names, types and orders.
MOVIES = TableSpec(
    "movies",
    schema_of(
        index=BIGINT,
        id=BIGINT,
        title=STRING,
        year=BIGINT,
        score=DOUBLE,
        genre_id=BIGINT,
    ),
)
ROLES = TableSpec("roles", schema_of(id=BIGINT, actor_id=BIGINT, role=STRING))
DIRECTORS = TableSpec(
    "directors", schema_of(id=BIGINT, name=STRING, year=BIGINT, gender=STRING)
)
ACTORS = TableSpec("actors", DIRECTORS.schema)
MOVIES_GENRES = TableSpec(
    "movies_genres", schema_of(id=BIGINT, genre=STRING, year=BIGINT)
)
FEMALE_COUNT = TableSpec(
    "female_count",
    schema_of(year=BIGINT, Count_Female_directors=BIGINT, Count_Female_actors=BIGINT),
)
MOVIES_DIRECTORS = TableSpec(
    "movies_directors", schema_of(id=BIGINT, director_id=BIGINT)
)

WAREHOUSE_TABLES = (
    MOVIES,
    ROLES,
    DIRECTORS,
    ACTORS,
    MOVIES_GENRES,
    FEMALE_COUNT,
    MOVIES_DIRECTORS,
)
BATCH_TABLES = (DIRECTORS, ACTORS, MOVIES_GENRES, FEMALE_COUNT)

# The three topics. In each of them, ``id`` is the film id.
MOVIES_TOPIC = Topic(
    "movies", ("id", "title", "year", "score", "genre_id"), "score", MOVIES
)
ROLES_TOPIC = Topic("roles", ("id", "actor_id", "role"), "role", ROLES)
DIRECTORS_TOPIC = Topic(
    "directors", ("id", "director_id"), "director_id", MOVIES_DIRECTORS
)

TOPICS = (MOVIES_TOPIC, ROLES_TOPIC, DIRECTORS_TOPIC)

# The message schema shared by all topic sources. Offsets are unique per topic and increase in arrival order
# within a partition.
MESSAGE_SCHEMA = schema_of(msg_offset=BIGINT, msg_time=TIMESTAMP, value=BinaryType())

# Required columns of the CSV exports.
PEOPLE_COLUMNS = ("id", "first_name", "last_name", "gender", "year")
GENRE_COLUMNS = ("id", "genre", "year")

# The full headers of the two people exports. A blank header is read as ``_c0``.
ACTORS_HEADER = ("index", *PEOPLE_COLUMNS)
DIRECTORS_HEADER = ("_c0", *ACTORS_HEADER)

# Gender codes. Matching is exact: "f" and " F" match neither code.
FEMALE = "F"
MALE = "M"

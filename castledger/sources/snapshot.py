"""Snapshots of the catalogue's unmodified raw inputs, stored as Parquet datasets in one directory.

The warehouse is filtered to women and scored films, so audits, reports and models read the raw
inputs instead. A snapshot can contain any of these datasets, each as ``<name>.parquet``:

- ``raw_directors``, ``raw_actors``, ``raw_movies_genres``: the CSV exports, with all columns as strings
- ``msg_movies``, ``msg_roles``, ``msg_directors``: the messages from each topic
- ``export_lines``: a later people export as unparsed CSV lines, with columns ``line_no, file_name, line``
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castledger.schemas import (
    ACTORS_HEADER,
    DIRECTORS_HEADER,
    GENRE_COLUMNS,
    PEOPLE_COLUMNS,
    TOPICS,
    Topic,
)
from castledger.sources.exports import Exports, parse_csv_lines, require_columns
from castledger.sources.topics import Broker, FolderBroker

RAW_DIRECTORS = "raw_directors"
RAW_ACTORS = "raw_actors"
RAW_GENRES = "raw_movies_genres"


@dataclass(frozen=True)
class Snapshot:
    """The raw inputs stored in ``folder``. Datasets are loaded lazily."""

    spark: SparkSession
    folder: str

    def dataset(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    @cached_property
    def raw_directors(self) -> DataFrame:
        return require_columns(
            self.dataset(RAW_DIRECTORS), PEOPLE_COLUMNS, RAW_DIRECTORS
        )

    @cached_property
    def raw_actors(self) -> DataFrame:
        return require_columns(self.dataset(RAW_ACTORS), PEOPLE_COLUMNS, RAW_ACTORS)

    @cached_property
    def raw_genres(self) -> DataFrame:
        return require_columns(self.dataset(RAW_GENRES), GENRE_COLUMNS, RAW_GENRES)

    @property
    def exports(self) -> Exports:
        return Exports(self.raw_directors, self.raw_actors, self.raw_genres)

    @property
    def later_directors(self) -> DataFrame:
        """Directors parsed from the later export, as string columns plus ``line_no``."""
        return parse_csv_lines(self._later_lines("directors"), DIRECTORS_HEADER)

    @property
    def later_actors(self) -> DataFrame:
        """Actors parsed from the later export, as string columns plus ``line_no``."""
        return parse_csv_lines(self._later_lines("actors"), ACTORS_HEADER)

    @property
    def broker(self) -> FolderBroker:
        """A broker that lets streaming jobs replay the snapshot's topics."""
        return FolderBroker(self.spark, self.folder)

    def messages(self, topic: Topic) -> DataFrame:
        return self.broker.read(topic)

    @property
    def all_messages(self) -> dict[Topic, DataFrame]:
        return {topic: self.messages(topic) for topic in TOPICS}

    def capture(self, exports: Exports, broker: Broker) -> None:
        """Write the live inputs to the snapshot. Fail rather than overwrite an existing snapshot."""
        exports.directors.write.parquet(self._path(RAW_DIRECTORS))
        exports.actors.write.parquet(self._path(RAW_ACTORS))
        exports.genres.write.parquet(self._path(RAW_GENRES))
        for topic in TOPICS:
            broker.read(topic).write.parquet(self.broker.location(topic).path)

    def _later_lines(self, file_name: str) -> DataFrame:
        return (
            self.dataset("export_lines")
            .filter(F.col("file_name") == file_name)
            .select("line_no", "line")
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

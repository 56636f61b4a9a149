"""Queries that replay a snapshot's topics through a streaming job into scratch tables and return the result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from castledger.functions.messages import decode_message
from castledger.plans.cleaning import clean_people
from castledger.plans.inventory import compute_control_totals
from castledger.schemas import (
    ACTORS,
    DIRECTORS_TOPIC,
    MOVIES_TOPIC,
    ROLES_TOPIC,
    TOPICS,
    Topic,
)
from castledger.sources.locations import scratch_folder
from castledger.sources.snapshot import Snapshot
from castledger.sources.warehouse import FolderWarehouse
from castledger.streaming import archive, deliveries, films, ingest, matching, summaries
from castledger.streaming.runner import StreamSettings, run_streams


def _replay(
    spark: SparkSession, folder: str, start: Callable[..., StreamingQuery], **options
) -> FolderWarehouse:
    warehouse = FolderWarehouse.scratch(spark)
    run_streams(
        [
            start(
                Snapshot(spark, folder).broker,
                warehouse,
                StreamSettings.scratch(spark),
                **options,
            )
        ]
    )
    return warehouse


def _ingest(
    spark: SparkSession, folder: str, topic: Topic, **options: bool
) -> DataFrame:
    return (
        _replay(spark, folder, ingest.start_ingest, topic=topic, **options)
        .table(topic.table)
        .read()
    )


def ingest_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest scored film messages into the movies table."""
    return _ingest(spark, folder, MOVIES_TOPIC)


def ingest_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest casting messages that have a role field into the roles table."""
    return _ingest(spark, folder, ROLES_TOPIC)


def ingest_roles_stripped(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest casting messages with trailing newlines stripped, so that blank roles are dropped."""
    return _ingest(spark, folder, ROLES_TOPIC, strip_terminator=True)


def ingest_movies_directors(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest messages with a parseable director id into the movies_directors table."""
    return _ingest(spark, folder, DIRECTORS_TOPIC)


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all three topics and return the quarantined messages with their rejection reasons."""
    warehouse = FolderWarehouse.scratch(spark)
    ingest.ingest_topics(
        Snapshot(spark, folder).broker,
        warehouse,
        StreamSettings.scratch(spark),
        quarantine=True,
    )
    return warehouse.table(ingest.QUARANTINED_MESSAGES).read()


def _archive(spark: SparkSession, folder: str) -> DataFrame:
    archive_path = scratch_folder(spark, "archive").path
    run_streams(
        [
            archive.start_archive(
                Snapshot(spark, folder).broker,
                archive_path,
                StreamSettings.scratch(spark),
            )
        ]
    )
    return archive.read_archive(spark, archive_path)


def archive_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all raw messages by topic and date, and return them decoded as text."""
    message = decode_message(F.col("value")).alias("message")
    return _archive(spark, folder).select(
        "topic", "msg_offset", "msg_time", "msg_date", message
    )


def rebuild_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate recovery: archive the topics, rebuild their tables from the archive alone, and return control totals."""
    warehouse = FolderWarehouse.scratch(spark)
    archive.rebuild_tables(_archive(spark, folder), warehouse)
    return compute_control_totals(warehouse, [topic.table for topic in TOPICS])


def stream_dedup_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the roles stream so that resent and replayed messages are stored only once."""
    return (
        _replay(spark, folder, ingest.start_distinct_roles)
        .table(ingest.DISTINCT_ROLES)
        .read()
    )


def stream_female_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Load the actors table, then stream the roles of its female actors, enriched with their names."""
    snapshot = Snapshot(spark, folder)
    warehouse = FolderWarehouse.scratch(spark)
    warehouse.ensure(ACTORS).append(clean_people(snapshot.raw_actors))
    run_streams(
        [
            ingest.start_female_roles(
                snapshot.broker, warehouse, StreamSettings.scratch(spark)
            )
        ]
    )
    return warehouse.table(ingest.FEMALE_ROLES).read()


def stream_movies_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the movies stream and return the latest row for each film."""
    return (
        _replay(spark, folder, films.start_current_films)
        .table(films.CURRENT_FILMS)
        .read()
    )


def stream_scores_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate scores by year, counting only the latest revision of each film."""
    return (
        _replay(spark, folder, films.start_scores_by_year)
        .table(films.SCORES_BY_YEAR)
        .read()
    )


def stream_cast_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each film's casting messages into deliveries, split on gaps of more than five minutes."""
    return (
        _replay(spark, folder, deliveries.start_cast_deliveries)
        .table(deliveries.CAST_DELIVERIES)
        .read()
    )


def stream_topic_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Count each topic's messages, bytes and accepted rows in 15-second tumbling windows."""
    return (
        _replay(spark, folder, summaries.start_throughput)
        .table(summaries.TOPIC_THROUGHPUT)
        .read()
    )


def stream_movie_director_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join film messages to director messages sent within 15 minutes of them."""
    return (
        _replay(spark, folder, matching.start_film_director_pairs)
        .table(matching.FILM_DIRECTOR_PAIRS)
        .read()
    )


def stream_unmatched_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each casting message with no matching film message within one hour."""
    return matching.standing_alerts(_replay(spark, folder, matching.start_role_alerts))

"""Smoke tests for a new cluster or file system. Each runs one step of a streaming job on a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castledger.plans.inventory import compute_control_totals
from castledger.schemas import DIRECTORS_TOPIC, MESSAGE_SCHEMA, MOVIES_TOPIC, TOPICS
from castledger.sources.locations import scratch_folder
from castledger.sources.snapshot import Snapshot
from castledger.sources.warehouse import FolderWarehouse
from castledger.streaming.ingest import start_ingest
from castledger.streaming.runner import (
    StreamSettings,
    is_idle,
    run_streams,
    running,
    build_stream_writer,
)

SHORT_INTERVAL = "500 milliseconds"


def _short_interval_settings(spark: SparkSession) -> StreamSettings:
    return StreamSettings(
        scratch_folder(spark, "checkpoints").path, interval=SHORT_INTERVAL
    )


def streamed_movie_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Check the source: stream the movies topic from the earliest offset and return the messages received."""
    output_path = scratch_folder(spark, "messages").path
    messages = Snapshot(spark, folder).broker.stream(MOVIES_TOPIC)
    run_streams(
        [
            build_stream_writer(messages, StreamSettings.scratch(spark), "copy").start(
                output_path, format="parquet"
            )
        ]
    )
    return (
        spark.read.schema(MESSAGE_SCHEMA)
        .parquet(output_path)
        .selectExpr("msg_offset", "msg_time", "string(value) AS message")
    )


def directions_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Check the sink: append each micro-batch of the directors topic, keeping every row's offset."""
    warehouse = FolderWarehouse.scratch(spark)
    broker = Snapshot(spark, folder).broker
    settings = StreamSettings.scratch(spark)
    run_streams(
        [start_ingest(broker, warehouse, settings, DIRECTORS_TOPIC, keep_offset=True)]
    )
    return warehouse.table(DIRECTORS_TOPIC.table).read()


def movies_on_a_timer(spark: SparkSession, folder: str) -> DataFrame:
    """Check the trigger: ingest the movies topic with a processing-time trigger, as a long-running job does."""
    warehouse = FolderWarehouse.scratch(spark)
    with running(
        [
            start_ingest(
                Snapshot(spark, folder).broker,
                warehouse,
                _short_interval_settings(spark),
                MOVIES_TOPIC,
            )
        ]
    ) as (stream,):
        stream.processAllAvailable()
    return warehouse.table(MOVIES_TOPIC.table).read()


def totals_after_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Check graceful shutdown: run the three ingest jobs, stop them once idle, and return control totals."""
    warehouse = FolderWarehouse.scratch(spark)
    broker = Snapshot(spark, folder).broker
    settings = _short_interval_settings(spark)
    run_streams(
        (start_ingest(broker, warehouse, settings, topic) for topic in TOPICS),
        until=is_idle,
    )
    return compute_control_totals(warehouse, [topic.table for topic in TOPICS])

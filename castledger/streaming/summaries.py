"""Streaming jobs that maintain running counts."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from castledger.functions.times import time_slot
from castledger.operators.rows import (
    with_literal_columns,
    replace_by_key,
    union_by_name,
)
from castledger.operators.stages import persisted
from castledger.plans.cleaning import female_tallies, filter_reportable_years
from castledger.plans.parsing import parse_messages
from castledger.schemas import (
    ACTORS_HEADER,
    BIGINT,
    DIRECTORS_HEADER,
    FEMALE_COUNT,
    STRING,
    TIMESTAMP,
    TOPICS,
    TableSpec,
    Topic,
    schema_of,
)
from castledger.sources.exports import stream_csv
from castledger.sources.topics import Broker
from castledger.sources.warehouse import FolderWarehouse
from castledger.streaming.runner import StreamSettings, start_batches

THROUGHPUT_WINDOW = "15 seconds"

# Both jobs use map-side partial aggregation and keep only one state row per year or window.
SMALL_STATE_PARTITIONS = 4

TOPIC_THROUGHPUT = TableSpec(
    "topic_throughput",
    schema_of(
        topic=STRING,
        window_start=TIMESTAMP,
        messages=BIGINT,
        byte_count=BIGINT,
        accepted=BIGINT,
    ),
)


def start_female_count(
    directors_folder: str,
    actors_folder: str,
    warehouse: FolderWarehouse,
    settings: StreamSettings,
    **csv_options: str,
) -> StreamingQuery:
    """Start updating ``female_count`` as director and actor CSV exports land in their folders.

    The state holds one pair of counts per year, including years seen in only one source, so rows that arrive
    before their year appears in the other source are still counted.
    """
    table = warehouse.ensure(FEMALE_COUNT)
    yearly_counts = female_tallies(
        stream_csv(warehouse.spark, directors_folder, DIRECTORS_HEADER, **csv_options),
        stream_csv(warehouse.spark, actors_folder, ACTORS_HEADER, **csv_options),
    )

    def refresh_table(batch_df: DataFrame, _load_id: str) -> None:
        table.refresh(filter_reportable_years(batch_df))

    return start_batches(
        yearly_counts,
        settings,
        "female-count",
        refresh_table,
        "complete",
        SMALL_STATE_PARTITIONS,
    )


def start_throughput(
    broker: Broker, warehouse: FolderWarehouse, settings: StreamSettings
) -> StreamingQuery:
    """Start counting each topic's messages, bytes and accepted rows in 15-second event-time windows.

    Late messages update their window. State grows with time rather than volume: 5,760 rows per topic per day.
    """
    table = warehouse.ensure_sliced(
        TOPIC_THROUGHPUT, time_slot(F.col("window_start"), timedelta(days=1))
    )

    def read_topic(topic: Topic) -> DataFrame:
        parsed = parse_messages(broker.stream(topic), topic)
        is_accepted = F.col(topic.required).isNotNull().alias("accepted")
        return with_literal_columns(
            parsed.select("msg_time", "value", is_accepted), topic=topic.name
        )

    def upsert_batch(batch_df: DataFrame, _load_id: str) -> None:
        with persisted(batch_df):
            table.upsert(
                batch_df, partial(replace_by_key, key=["topic", "window_start"])
            )

    windowed_counts = (
        union_by_name(read_topic(topic) for topic in TOPICS)
        .groupBy("topic", F.window("msg_time", THROUGHPUT_WINDOW))
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.octet_length("value")).alias("byte_count"),
            F.count_if("accepted").alias("accepted"),
        )
        .withColumn("window_start", F.col("window.start"))
        .select(*TOPIC_THROUGHPUT.columns)
    )
    return start_batches(
        windowed_counts,
        settings,
        "throughput",
        upsert_batch,
        "update",
        SMALL_STATE_PARTITIONS,
    )

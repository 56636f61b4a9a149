"""Archive all raw messages so that tables can be rebuilt after topic retention expires."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructType

from castledger.functions.times import utc_date
from castledger.operators.rows import with_literal_columns, union_by_name
from castledger.plans.parsing import parse_accepted_messages
from castledger.schemas import MESSAGE_SCHEMA, STRING, TOPICS, schema_of
from castledger.sources.topics import Broker
from castledger.sources.warehouse import Warehouse
from castledger.streaming.runner import StreamSettings, build_stream_writer

ARCHIVE_PARTITION_SCHEMA = schema_of(topic=STRING, msg_date=DateType())


def start_archive(
    broker: Broker, archive_path: str, settings: StreamSettings
) -> StreamingQuery:
    """Start streaming all three topics, byte for byte, to Parquet partitioned by topic and UTC date.

    Spark's file sink logs the files of each micro-batch, which gives exactly-once output across restarts.
    """
    messages_df = union_by_name(
        with_literal_columns(broker.stream(topic), topic=topic.name) for topic in TOPICS
    )
    writer = build_stream_writer(
        messages_df.withColumn("msg_date", utc_date(F.col("msg_time"))),
        settings,
        "archive",
    )
    return writer.start(
        archive_path,
        format="parquet",
        partitionBy=ARCHIVE_PARTITION_SCHEMA.fieldNames(),
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archived messages. Filtering on ``topic`` or ``msg_date`` enables partition pruning."""
    return spark.read.schema(
        StructType([*MESSAGE_SCHEMA, *ARCHIVE_PARTITION_SCHEMA])
    ).parquet(archive_path)


def rebuild_tables(archive_df: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite ``movies``, ``roles`` and ``movies_directors`` with rows parsed from the archived messages."""
    for topic in TOPICS:
        messages_df = archive_df.filter(F.col("topic") == topic.name)
        warehouse.ensure(topic.table).replace(
            parse_accepted_messages(messages_df, topic)
        )

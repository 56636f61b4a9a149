"""Message topics backed by Kafka or by files. Both expose the columns ``msg_offset, msg_time, value``."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castledger.operators.ordering import add_global_row_number, with_preceding_max
from castledger.operators.stages import materialize
from castledger.schemas import MESSAGE_SCHEMA, Topic
from castledger.sources.locations import NO_FILE_AGE_LIMIT_OPTIONS, Location

# The subset of Kafka record columns that the jobs use.
RECORD_SCHEMA = "partition int, offset bigint, timestamp timestamp, value binary"

# ``msg_offset`` packs the partition number into the high bits and the partition offset into this many low bits.
_OFFSET_BITS = 46


class Broker(Protocol):
    """Interface for reading from and publishing to topics."""

    def read(self, topic: Topic) -> DataFrame:
        """Read the topic's current messages as a batch, with offsets increasing in arrival order."""

    def stream(self, topic: Topic, in_order: bool = False) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offset.

        Jobs that use last-write-wins by offset set ``in_order``, which fails if the topic has no total ordering.
        """

    def send(self, topic: Topic, messages_df: DataFrame) -> None:
        """Publish the binary ``value`` column as messages without keys. Raise if the send fails."""

    def position(self) -> dict[str, Column]:
        """Return expressions for a streamed message's ``partition_no`` and ``partition_offset``."""


class PartitionedBroker(ABC):
    """Base class for brokers whose topics have one or more partitions, each with independent offsets."""

    @abstractmethod
    def records(self, topic: Topic, streaming: bool) -> DataFrame:
        """Read records from all partitions, starting from the earliest offsets."""

    def read(self, topic: Topic) -> DataFrame:
        """Read as a batch. Multiple partitions are merged by timestamp, preserving each one's order, and renumbered."""
        records_df = materialize(
            self.records(topic, streaming=False).select(
                "partition", "offset", "timestamp", "value"
            )
        )
        if records_df.filter(F.col("partition") > 0).isEmpty():
            return _as_messages(records_df, F.col("offset"))
        preceding_max_df = with_preceding_max(
            records_df, "partition", "offset", "timestamp"
        )
        numbered_df = add_global_row_number(
            preceding_max_df,
            F.greatest("earlier_max", "timestamp"),
            "partition",
            "offset",
        )
        return _as_messages(numbered_df, F.col("row_no") - 1)

    def stream(self, topic: Topic, in_order: bool = False) -> DataFrame:
        offset = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col(
            "offset"
        )
        if in_order:
            error_message = f"this job needs one order of arrival, but the topic {topic.name} has several partitions"
            offset = F.when(F.col("partition") == 0, offset).otherwise(
                F.raise_error(F.lit(error_message))
            )
        return _as_messages(self.records(topic, streaming=True), offset)

    def position(self) -> dict[str, Column]:
        partition_offset = F.col("msg_offset").bitwiseAND((1 << _OFFSET_BITS) - 1)
        return {
            "partition_no": F.shiftright("msg_offset", _OFFSET_BITS),
            "partition_offset": partition_offset,
        }


def _as_messages(records_df: DataFrame, offset: Column) -> DataFrame:
    return records_df.select(
        offset.alias("msg_offset"), F.col("timestamp").alias("msg_time"), "value"
    )


@dataclass(frozen=True)
class KafkaBroker(PartitionedBroker):
    """Topics on a Kafka cluster. Spark's Kafka connector must be on the classpath.

    ``options`` are passed to the connector, e.g. security settings, ``maxOffsetsPerTrigger`` to limit
    micro-batch size, or ``minPartitions`` to read one partition with multiple tasks.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def records(self, topic: Topic, streaming: bool) -> DataFrame:
        reader = self.spark.readStream if streaming else self.spark.read
        return reader.load(format="kafka", **self.subscription(topic))

    def send(self, topic: Topic, messages_df: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": topic.name,
            **self.options,
        }
        messages_df.select("value").write.save(format="kafka", mode="append", **options)

    def subscription(self, topic: Topic) -> dict[str, str]:
        """Return the connector options for reading the topic."""
        base_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic.name,
        }
        return {**base_options, "startingOffsets": "earliest", **self.options}


@dataclass(frozen=True)
class RecordDump(PartitionedBroker):
    """Externally exported Kafka records: Parquet files with ``RECORD_SCHEMA`` at any depth under ``<root>/<topic>``."""

    spark: SparkSession
    root: str

    def records(self, topic: Topic, streaming: bool) -> DataFrame:
        reader = (
            self.spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS)
            if streaming
            else self.spark.read
        )
        return reader.schema(RECORD_SCHEMA).parquet(
            f"{self.root}/{topic.name}", recursiveFileLookup=True
        )

    def send(self, topic: Topic, messages_df: DataFrame) -> None:
        raise PermissionError(
            f"the records in {self.root} are a copy, and can't be sent to"
        )


@dataclass(frozen=True)
class FolderBroker:
    """Topics stored as Parquet, where ``<root>/msg_<topic>.parquet`` is a single file or an append-only directory.

    ``files_per_batch`` limits micro-batch size, so a large backlog is processed in checkpointed
    increments. Each topic supports only one producer at a time.
    """

    spark: SparkSession
    root: str
    files_per_batch: int = 10_000

    def location(self, topic: Topic) -> Location:
        return Location(self.spark, self.root) / f"msg_{topic.name}.parquet"

    def read(self, topic: Topic) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.location(topic).path)

    def stream(self, topic: Topic, in_order: bool = False) -> DataFrame:
        # The file stream source only accepts a single file if its path is a glob pattern.
        location = self.location(topic)
        pattern = location.parent / f"{{{location.name}}}"
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, **NO_FILE_AGE_LIMIT_OPTIONS
        )
        return reader.schema(MESSAGE_SCHEMA).parquet(pattern.path)

    def send(self, topic: Topic, messages_df: DataFrame) -> None:
        offset = F.monotonically_increasing_id() + self._next_offset(topic)
        output_df = messages_df.select(
            offset.alias("msg_offset"), F.now().alias("msg_time"), "value"
        )
        output_df.write.parquet(self.location(topic).path, mode="append")

    def position(self) -> dict[str, Column]:
        return {"partition_no": F.lit(0), "partition_offset": F.col("msg_offset")}

    def _next_offset(self, topic: Topic) -> int:
        if not self.location(topic).exists():
            return 0
        return (
            self.read(topic)
            .agg(F.coalesce(F.max("msg_offset") + 1, F.lit(0)))
            .first()[0]
        )

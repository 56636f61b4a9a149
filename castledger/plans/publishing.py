"""Publish feed files to the topics consumed by the streaming jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castledger.functions.messages import TERMINATOR, decode_message
from castledger.operators.rows import with_literal_columns, union_by_name
from castledger.schemas import TOPICS, Topic
from castledger.sources.topics import Broker

log = logging.getLogger(__name__)


def publish_files(
    spark: SparkSession,
    paths_by_topic: Mapping[Topic, str],
    broker: Broker,
    terminator: str = TERMINATOR,
    line_separator: str | None = None,
) -> None:
    """Publish every line of each text file to its topic, as UTF-8 with ``terminator`` appended.

    Headers, empty lines and duplicates are all sent. Lines are sent in parallel, so order isn't preserved.
    A missing file fails the job before anything is sent, and a failed send fails it immediately.
    Lines are split on LF, CR or CRLF, or only on ``line_separator`` if it is given.
    """
    lines_by_topic = {
        topic: spark.read.text(path, lineSep=line_separator)
        for topic, path in paths_by_topic.items()
    }
    message = F.concat("value", F.lit(terminator)).cast("binary").alias("value")
    for topic, topic_lines in lines_by_topic.items():
        broker.send(topic, topic_lines.select(message))
        log.info("published %s to %s", paths_by_topic[topic], topic.name)


def topic_contents(broker: Broker) -> DataFrame:
    """Return every message in the three topics as ``topic, message, byte_count``."""
    messages = union_by_name(
        with_literal_columns(broker.read(topic), topic=topic.name) for topic in TOPICS
    )
    byte_count = F.octet_length("value").cast("bigint")
    return messages.select(
        "topic",
        decode_message(F.col("value")).alias("message"),
        byte_count.alias("byte_count"),
    )

"""Tests for publishing to topics and mapping Kafka records to messages."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from castledger.plans.publishing import publish_files, topic_contents
from castledger.schemas import (
    DIRECTORS_TOPIC,
    MESSAGE_SCHEMA,
    MOVIES,
    MOVIES_TOPIC,
    ROLES_TOPIC,
)
from castledger.sources.topics import RECORD_SCHEMA, KafkaBroker, RecordDump
from castledger.streaming.films import start_current_films
from castledger.streaming.ingest import ingest_topics
from castledger.streaming.runner import run_streams
from tests.comparing import as_multiset
from tests.samples import START_TIME


@pytest.fixture
def feeds(tmp_path):
    texts = {
        MOVIES_TOPIC: "id;title\n1;Élan\n\n1;Élan\nlast",
        ROLES_TOPIC: "1;2;Hero\r\n",
        DIRECTORS_TOPIC: "",
    }
    for topic, text in texts.items():
        (tmp_path / topic.name).write_bytes(text.encode())
    return {topic: str(tmp_path / topic.name) for topic in texts}


def test_publishes_every_line_of_every_file(spark, feeds, broker):
    publish_files(spark, feeds, broker)
    movies = [
        ("id;title\n", 9),
        ("1;Élan\n", 8),
        ("\n", 1),
        ("1;Élan\n", 8),
        ("last\n", 5),
    ]
    assert as_multiset(topic_contents(broker)) == as_multiset(
        [*[("movies", *row) for row in movies], ("roles", "1;2;Hero\n", 9)]
    )


def test_later_messages_get_higher_offsets(spark, feeds, broker):
    publish_files(spark, feeds, broker)
    publish_files(spark, {MOVIES_TOPIC: feeds[ROLES_TOPIC]}, broker)
    messages = broker.read(MOVIES_TOPIC).orderBy("msg_offset").collect()
    assert len({row.msg_offset for row in messages}) == 6
    assert messages[-1].value == b"1;2;Hero\n"


def test_missing_file_fails_job_before_publishing(spark, feeds, broker):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        publish_files(
            spark,
            {**feeds, DIRECTORS_TOPIC: feeds[DIRECTORS_TOPIC] + ".absent"},
            broker,
        )
    assert not broker.location(MOVIES_TOPIC).exists()


def test_publish_error_fails_job(spark, feeds, broker, tmp_path):
    (tmp_path / "topics").write_text("a file where the folder should be")
    with pytest.raises(Exception, match="topics"):
        publish_files(spark, feeds, broker)


def test_kafka_subscription_uses_earliest_offsets_and_custom_options(spark):
    assert KafkaBroker(
        spark, "broker:9092", options={"minPartitions": "64"}
    ).subscription(ROLES_TOPIC) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "roles",
        "startingOffsets": "earliest",
        "minPartitions": "64",
    }


@pytest.fixture
def dump(spark, tmp_path):
    return RecordDump(spark, str(tmp_path / "records"))


def write_record(dump, partition, offset, minute, score):
    row = (
        partition,
        offset,
        START_TIME + timedelta(minutes=minute),
        f"1;A;1999;{score}".encode(),
    )
    dump.spark.createDataFrame([row], RECORD_SCHEMA).coalesce(1).write.parquet(
        f"{dump.root}/movies/{partition}", "append"
    )


@pytest.mark.parametrize("keep_partition", [False, True])
def test_ingest_discovers_new_partitions(dump, warehouse, catch_up, keep_partition):
    for partition in (0, 900):
        write_record(dump, partition, 5, 0, 7)
        ingest_topics(
            dump, warehouse, catch_up, [MOVIES_TOPIC], keep_partition=keep_partition
        )
    positions = [(0, 5), (900, 5)] if keep_partition else [(), ()]
    assert as_multiset(warehouse.table(MOVIES).read()) == as_multiset(
        [(*position, None, 1, "A", 1999, 7.0, None) for position in positions]
    )


def test_partitions_are_merged_by_timestamp_preserving_offset_order(dump):
    write_record(dump, 0, 100, 10, 1)
    write_record(dump, 0, 101, 5, 2)
    assert sorted(row.msg_offset for row in dump.read(MOVIES_TOPIC).collect()) == [
        100,
        101,
    ]
    write_record(dump, 1, 3, 7, 0)
    write_record(dump, 1, 4, 70, 3)
    merged_df = dump.read(MOVIES_TOPIC)
    assert merged_df.schema.toNullable() == MESSAGE_SCHEMA
    assert [
        (row.msg_offset, int(row.value[-1:])) for row in sorted(merged_df.collect())
    ] == [(n, n) for n in range(4)]


def test_current_films_rejects_multi_partition_topic_to_avoid_stale_revisions(
    dump, warehouse, catch_up
):
    write_record(dump, 1, 100, 0, 1)
    write_record(dump, 0, 3, 60, 9)
    with pytest.raises(StreamingQueryException, match="several partitions"):
        run_streams([start_current_films(dump, warehouse, catch_up)])

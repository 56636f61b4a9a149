"""Tests for the three ingest streams: output, shutdown, failure and recovery."""

import os
import threading
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from castledger.plans.bootstrap import load_warehouse
from castledger.schemas import (
    ACTORS,
    DIRECTORS_TOPIC,
    MOVIES_TOPIC,
    ROLES,
    ROLES_TOPIC,
    TOPICS,
)
from castledger.sources.folder_tables import FolderTable
from castledger.streaming import archive
from castledger.streaming.ingest import (
    QUARANTINED_MESSAGES,
    ingest_topics,
    start_ingest,
)
from castledger.streaming.runner import StreamSettings, run_streams, running
from tests.comparing import as_multiset
from tests.samples import publish_messages, messages, write_exports

# Synthetic messages, some deliberately malformed, mapped to their expected row or rejection reason.
CASES = {
    MOVIES_TOPIC: {
        "1;Alpha;1999;7.3;4\n": (None, 1, "Alpha", 1999, 7.300000190734863, 4),
        "2;Beta;2000;;4\n": "blank_field",
        "3;Gamma;2000;NaN;4\n": "bad_number",
        "4;One;Two;2001;6.5;3\n": (None, 4, "One", None, 2001.0, 6),
        "5;Eps;2002;8\n": (None, 5, "Eps", 2002, 8.0, None),
        "id;title;year;score;genre_id\n": "bad_number",
        " \n": "blank_message",
    },
    ROLES_TOPIC: {
        "1;10;Hero\n": (1, 10, "Hero\n"),
        "1;11;\n": (1, 11, "\n"),
        "1;12;": (1, 12, ""),
        "1;13\n": "missing_field",
        "1;14;A;B\n": (1, 14, "A"),
        "id;actor_id;role\n": (None, None, "role\n"),
    },
    DIRECTORS_TOPIC: {
        "1;20\n": (1, 20),
        "x;21\n": (None, 21),
        "2;\n": "blank_field",
        "3;2147483648\n": "bad_number",
        b"\xff\xfe;22\n": (None, 22),
    },
}


@pytest.fixture
def filled(broker):
    for topic, cases in CASES.items():
        publish_messages(broker, topic, messages(*cases))
    return broker


def assert_loaded_once(warehouse):
    for topic, cases in CASES.items():
        expected = [row for row in cases.values() if isinstance(row, tuple)]
        assert as_multiset(warehouse.table(topic.table).read()) == as_multiset(expected)


def crash_after_writing(monkeypatch, table_name):
    """Make the next append to the table raise after writing its rows."""
    original_append = FolderTable.append

    def append_and_crash(table, rows, load_id=None):
        result = original_append(table, rows, load_id)
        if table.spec.name == table_name:
            monkeypatch.setattr(FolderTable, "append", original_append)
            raise RuntimeError("power cut")
        return result

    monkeypatch.setattr(FolderTable, "append", append_and_crash)


def test_each_topic_loads_expected_rows(filled, warehouse, catch_up, either_ansi_mode):
    ingest_topics(filled, warehouse, catch_up)
    assert_loaded_once(warehouse)


@pytest.mark.parametrize("quarantine", [False, True])
def test_stripping_the_terminator_drops_blank_roles(
    filled, warehouse, catch_up, quarantine
):
    ingest_topics(
        filled,
        warehouse,
        catch_up,
        [ROLES_TOPIC],
        strip_terminator=True,
        quarantine=quarantine,
    )
    assert as_multiset(warehouse.table(ROLES).read()) == as_multiset(
        [(1, 10, "Hero"), (1, 14, "A"), (None, None, "role")]
    )


def test_messages_are_loaded_or_quarantined_exactly_once_after_crash(
    filled, warehouse, catch_up, monkeypatch
):
    crash_after_writing(monkeypatch, "movies")
    with pytest.raises(StreamingQueryException, match="power cut"):
        ingest_topics(filled, warehouse, catch_up, quarantine=True)
    ingest_topics(filled, warehouse, catch_up, quarantine=True)
    assert_loaded_once(warehouse)
    assert as_multiset(warehouse.table(QUARANTINED_MESSAGES).read()) == as_multiset(
        [
            (topic.name, offset, message, reason)
            for topic, cases in CASES.items()
            for offset, (message, reason) in enumerate(cases.items())
            if isinstance(reason, str)
        ]
    )


def test_restart_reads_only_new_messages(broker, warehouse, catch_up):
    def ingest_and_count_messages():
        stream = start_ingest(
            broker, warehouse, catch_up, ROLES_TOPIC, keep_offset=True
        )
        run_streams([stream])
        return sum(progress.numInputRows for progress in stream.recentProgress)

    publish_messages(broker, ROLES_TOPIC, messages("1;1;A", "1;1;A"))
    assert ingest_and_count_messages() == 2
    publish_messages(broker, ROLES_TOPIC, messages("rejected", first_offset=2))
    publish_messages(broker, ROLES_TOPIC, messages("1;1;A", "2;2;B", first_offset=3))
    assert ingest_and_count_messages() == 3
    assert ingest_and_count_messages() == 0
    assert sorted(
        row.msg_offset for row in warehouse.table(ROLES).read().collect()
    ) == [0, 1, 3, 4]


def test_new_checkpoint_location_reprocesses_all_messages(
    filled, warehouse, catch_up, tmp_path
):
    for settings in (catch_up, replace(catch_up, checkpoints=str(tmp_path / "other"))):
        ingest_topics(filled, warehouse, settings, [ROLES_TOPIC])
    assert warehouse.table(ROLES).read().count() == 10


def test_long_running_job_can_start_on_empty_topic(broker, warehouse, tmp_path):
    settings = StreamSettings(
        str(tmp_path / "checkpoints"), interval="100 milliseconds"
    )
    with running([start_ingest(broker, warehouse, settings, ROLES_TOPIC)]) as (stream,):
        for count in (1, 2):
            publish_messages(broker, ROLES_TOPIC, messages("1;1;A", first_offset=count))
            deadline = time.monotonic() + 60
            while warehouse.table(ROLES).read().count() < count:
                assert stream.isActive and time.monotonic() < deadline
    assert not stream.isActive


def test_keyboard_interrupt_stops_all_streams(spark, filled, warehouse, catch_up):
    def interrupt(_stream):
        raise KeyboardInterrupt

    long_running_settings = StreamSettings(catch_up.checkpoints)
    assert long_running_settings.interval == "15 seconds"
    with pytest.raises(KeyboardInterrupt):
        ingest_topics(filled, warehouse, long_running_settings, until=interrupt)
    assert spark.streams.active == []
    ingest_topics(filled, warehouse, catch_up)
    assert_loaded_once(warehouse)


def wait_until(condition):
    deadline = time.monotonic() + 60
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.05)


def test_long_running_job_respects_trigger_interval(broker, warehouse, catch_up):
    for offset in (0, 1):
        publish_messages(broker, ROLES_TOPIC, messages("1;1;A", first_offset=offset))
    long_interval_settings = StreamSettings(catch_up.checkpoints, interval="1000 days")
    with running(
        [start_ingest(broker, warehouse, long_interval_settings, ROLES_TOPIC)]
    ) as (stream,):
        wait_until(lambda: stream.lastProgress)
        time.sleep(1)
    assert warehouse.table(ROLES).read().count() == 1


def test_graceful_stop_commits_in_flight_batch(
    broker, warehouse, catch_up, monkeypatch
):
    original_append = FolderTable.append
    write_started = threading.Event()
    load_ids = []

    def slow_append(table, rows, load_id=None):
        load_ids.append(load_id)
        write_started.set()
        time.sleep(1)
        return original_append(table, rows, load_id)

    monkeypatch.setattr(FolderTable, "append", slow_append)
    publish_messages(broker, ROLES_TOPIC, messages("1;1;A"))
    stream = start_ingest(
        broker, warehouse, StreamSettings(catch_up.checkpoints), ROLES_TOPIC
    )
    run_streams([stream], until=lambda _: write_started.is_set())
    assert stream.exception() is None and warehouse.table(ROLES).read().count() == 1
    ingest_topics(broker, warehouse, catch_up, [ROLES_TOPIC])
    assert len(load_ids) == 1


def test_file_with_year_old_mtime_is_ingested_exactly_once(broker, warehouse, catch_up):
    for offset, age_seconds in enumerate([0, 365 * 86_400, 0]):
        publish_messages(broker, ROLES_TOPIC, messages("1;1;A", first_offset=offset))
        os.utime(
            Path(broker.location(ROLES_TOPIC).path, f"{offset}.parquet"),
            (time.time() - age_seconds,) * 2,
        )
        ingest_topics(broker, warehouse, catch_up, [ROLES_TOPIC], keep_offset=True)
    assert sorted(
        row.msg_offset for row in warehouse.table(ROLES).read().collect()
    ) == [0, 1, 2]


def test_stream_failure_stops_other_streams_during_slow_batch_load(
    spark, broker, warehouse, tmp_path, monkeypatch
):
    original_append = FolderTable.append

    def fail_or_block_append(table, rows, load_id=None):
        if table.spec.name == "movies":
            raise RuntimeError("power cut")
        if table.spec.name == "directors":
            wait_until(lambda: not spark.streams.active)
        return original_append(table, rows, load_id)

    monkeypatch.setattr(FolderTable, "append", fail_or_block_append)
    for offset in range(30):
        for topic in TOPICS:
            publish_messages(broker, topic, messages("1;1;1;1", first_offset=offset))
    with pytest.raises(StreamingQueryException, match="power cut"):
        load_warehouse(
            spark,
            write_exports(tmp_path),
            broker,
            warehouse,
            str(tmp_path / "checkpoints"),
        )
    assert (
        warehouse.table(ROLES).read().count() < 10
        and warehouse.table(ACTORS).read().isEmpty()
    )


def test_stream_failure_stops_other_streams(
    spark, filled, warehouse, catch_up, monkeypatch
):
    crash_after_writing(monkeypatch, "roles")
    with pytest.raises(StreamingQueryException, match="power cut"):
        ingest_topics(filled, warehouse, StreamSettings(catch_up.checkpoints))
    assert spark.streams.active == []


@pytest.mark.parametrize("failing_table", ["actors", "roles"])
def test_load_warehouse_resumes_after_failure(
    spark, filled, warehouse, tmp_path, monkeypatch, failing_table
):
    load_args = (
        spark,
        write_exports(tmp_path),
        filled,
        warehouse,
        str(tmp_path / "checkpoints"),
    )
    crash_after_writing(monkeypatch, failing_table)
    with pytest.raises(Exception, match="power cut"):
        load_warehouse(*load_args)
    assert spark.streams.active == []
    assert {
        row.table_name: row.row_count for row in load_warehouse(*load_args).collect()
    } == {
        "movies": 3,
        "roles": 5,
        "directors": 3,
        "actors": 5,
        "movies_genres": 3,
        "female_count": 2,
        "movies_directors": 3,
    }


def test_archive_preserves_raw_messages_and_can_rebuild_tables(
    spark, broker, warehouse, catch_up, tmp_path
):
    archive_dir = tmp_path / "archive"
    for batch_slice in (slice(0, 2), slice(2, None)):
        for topic, cases in CASES.items():
            publish_messages(broker, topic, messages(*cases)[batch_slice])
        run_streams([archive.start_archive(broker, str(archive_dir), catch_up)])
    archived_df = archive.read_archive(spark, str(archive_dir))
    published = [
        (topic.name, offset, value)
        for topic in TOPICS
        for offset, _, value in messages(*CASES[topic])
    ]
    assert as_multiset(
        archived_df.select("topic", "msg_offset", "value")
    ) == as_multiset(published)
    assert (archive_dir / "topic=roles" / "msg_date=2024-03-04").is_dir()
    archive.rebuild_tables(archived_df, warehouse)
    assert_loaded_once(warehouse)

"""Stateful streaming jobs match the batch results regardless of arrival order, restarts and crashes."""

import os
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from castledger.operators import joins
from castledger.plans.cleaning import clean_people
from castledger.schemas import ACTORS, FEMALE_COUNT, MOVIES_TOPIC, ROLES_TOPIC, TOPICS
from castledger.session import DEFAULT_SETTINGS
from castledger.sources.snapshot import Snapshot
from castledger.sources.topics import FolderBroker
from castledger.sources.warehouse import FolderWarehouse
from castledger.sql import get_query_sql
from castledger.streaming import (
    deliveries,
    films,
    ingest,
    matching,
    queries,
    runner,
    summaries,
)
from castledger.streaming.runner import StreamSettings, run_streams, running
from tests.comparing import assert_matches_sql, as_multiset
from tests.running import large_input_paths, settings
from tests.samples import (
    ACTORS_CSV,
    DIRECTORS_CSV,
    START_TIME,
    publish_messages,
    generate_adversarial_rows,
    messages,
)


def make_table_reader(spec):
    return lambda warehouse: warehouse.table(spec).read()


JOBS = {
    queries.stream_dedup_roles: (
        ingest.start_distinct_roles,
        make_table_reader(ingest.DISTINCT_ROLES),
    ),
    queries.stream_female_roles: (
        ingest.start_female_roles,
        make_table_reader(ingest.FEMALE_ROLES),
    ),
    queries.stream_movies_upsert: (
        films.start_current_films,
        make_table_reader(films.CURRENT_FILMS),
    ),
    queries.stream_scores_by_year: (
        films.start_scores_by_year,
        make_table_reader(films.SCORES_BY_YEAR),
    ),
    queries.stream_cast_deliveries: (
        deliveries.start_cast_deliveries,
        make_table_reader(deliveries.CAST_DELIVERIES),
    ),
    queries.stream_topic_throughput: (
        summaries.start_throughput,
        make_table_reader(summaries.TOPIC_THROUGHPUT),
    ),
    queries.stream_movie_director_join: (
        matching.start_film_director_pairs,
        make_table_reader(matching.FILM_DIRECTOR_PAIRS),
    ),
    queries.stream_unmatched_roles: (
        matching.start_role_alerts,
        matching.standing_alerts,
    ),
}


def run_until_crash(*start_fns):
    """Run each job until it fails after processing a micro-batch but before Spark commits it."""

    def start_failing_stream(df, stream_settings, job, process_batch, *args, **kwargs):
        def process_and_crash(batch_df, load_id):
            process_batch(batch_df, load_id)
            raise RuntimeError("power cut")

        return runner.start_batches(
            df, stream_settings, job, process_and_crash, *args, **kwargs
        )

    with pytest.MonkeyPatch.context() as patch:
        for module in (deliveries, films, ingest, matching, summaries):
            patch.setattr(module, "start_batches", start_failing_stream)
        with running(start() for start in start_fns) as streams:
            for stream in streams:
                with pytest.raises(StreamingQueryException, match="power cut"):
                    stream.awaitTermination()


@pytest.fixture(scope="module")
def battered_warehouse(spark, hostile_snapshot, tmp_path_factory):
    """Warehouse after running all jobs concurrently on out-of-order data with a restart, crash and empty batch."""
    base_dir = tmp_path_factory.mktemp("live")
    rows = generate_adversarial_rows()
    broker = FolderBroker(spark, f"{base_dir}/topics", files_per_batch=1)
    warehouse = FolderWarehouse(spark, f"{base_dir}/warehouse")
    warehouse.ensure(ACTORS).append(
        clean_people(Snapshot(spark, hostile_snapshot).raw_actors)
    )
    catch_up = StreamSettings(f"{base_dir}/checkpoints", until_caught_up=True)
    start_fns = [
        partial(start, broker, warehouse, catch_up) for start, _ in JOBS.values()
    ]

    def publish_batch(row_slice):
        for topic in TOPICS:
            publish_messages(broker, topic, rows[f"msg_{topic.name}"][row_slice])

    with large_input_paths(spark), settings(spark, DEFAULT_SETTINGS):
        publish_batch(slice(0, 40))
        run_streams(start() for start in start_fns)
        publish_batch(slice(40, -5))
        run_until_crash(*start_fns)
        publish_batch(slice(0, 0))
        publish_batch(slice(-5, None))
        run_streams(start() for start in start_fns)
    return warehouse


@pytest.mark.parametrize("query", JOBS, ids=lambda query: query.__name__)
def test_streaming_result_matches_batch_result(
    battered_warehouse, hostile_snapshot, query
):
    _, read_result = JOBS[query]
    assert_matches_sql(
        read_result(battered_warehouse), hostile_snapshot, get_query_sql(query)
    )


def test_update_retracts_score_from_previous_year(broker, warehouse, catch_up):
    def ingest_and_get_summary(*payloads, first_offset):
        publish_messages(
            broker, MOVIES_TOPIC, messages(*payloads, first_offset=first_offset)
        )
        run_streams([films.start_scores_by_year(broker, warehouse, catch_up)])
        return sorted(warehouse.table(films.SCORES_BY_YEAR).read().collect())

    initial_scores = "1;A;1999;9", "2;B;2000;8", "3;C;2000;4"
    assert ingest_and_get_summary(*initial_scores, first_offset=10) == [
        (1999, 1, 9, 9),
        (2000, 2, 6, 8),
    ]
    assert ingest_and_get_summary("1;A;2000;2", "2;B;0;8", first_offset=20) == [
        (2000, 2, 3, 4)
    ]
    assert ingest_and_get_summary("1;A;1950;10", first_offset=0) == [(2000, 2, 3, 4)]


def test_late_message_merges_only_adjacent_deliveries(broker, warehouse, catch_up):
    def ingest_and_get_deliveries(actor_by_minute):
        rows = [
            messages(f"1;{actor};A", first_offset=minute, at=timedelta(minutes=minute))[
                0
            ]
            for minute, actor in actor_by_minute
        ]
        publish_messages(broker, ROLES_TOPIC, rows)
        run_streams([deliveries.start_cast_deliveries(broker, warehouse, catch_up)])
        return [
            row[-2:]
            for row in sorted(
                warehouse.table(deliveries.CAST_DELIVERIES).read().collect()
            )
        ]

    assert ingest_and_get_deliveries([(0, 7), (10, 7), (11, 8), (60, "x")]) == [
        (1, 1),
        (2, 2),
        (1, 0),
    ]
    assert ingest_and_get_deliveries([(5, 9)]) == [(4, 3), (1, 0)]


def test_new_deliveries_are_counted_without_reading_hourly_partition(
    broker, warehouse, catch_up, either_size
):
    publish_messages(broker, ROLES_TOPIC, messages("1;7;A"))
    run_streams([deliveries.start_cast_deliveries(broker, warehouse, catch_up)])
    (parquet_file,) = Path(warehouse.root, "cast_mentions").rglob("*.parquet")
    # Deliberately corrupt the file so that reading its hourly partition would fail the stream.
    parquet_file.write_bytes(b"deliberately unreadable")

    publish_messages(
        broker,
        ROLES_TOPIC,
        messages("1;7;A", "1;8;A", "2;7;A", first_offset=1, at=timedelta(minutes=6)),
    )
    run_streams([deliveries.start_cast_deliveries(broker, warehouse, catch_up)])
    deliveries_df = (
        warehouse.table(deliveries.CAST_DELIVERIES)
        .read()
        .select("id", "messages", "actors")
    )
    assert as_multiset(deliveries_df) == as_multiset([(1, 1, 1), (1, 2, 2), (2, 1, 1)])


def test_message_is_counted_once_whether_or_not_its_partition_is_read(
    broker, warehouse, catch_up, either_size
):
    start = partial(deliveries.start_cast_deliveries, broker, warehouse, catch_up)

    def make_messages(minute, *payloads):
        return messages(
            *payloads, first_offset=100 * minute, at=timedelta(minutes=minute)
        )

    def read_deliveries():
        return as_multiset(
            warehouse.table(deliveries.CAST_DELIVERIES)
            .read()
            .select("id", "messages", "actors")
        )

    publish_messages(broker, ROLES_TOPIC, make_messages(50, "1;7;A"))
    run_streams([start()])
    # Film 1 continues within the first hour; film 2 spans both hours. The malformed records are synthetic test data.
    same_hour = make_messages(55, "1;7;A", "1;8;A")
    cross_hour = [
        *make_messages(59, "2;7;A"),
        *make_messages(61, "2;7;A", "2;7;A", "2;x;A"),
    ]
    malformed = [
        *make_messages(70, "x;7;A", "3;7", "", "4;;A"),
        (1, None, b"2;9;A"),
        (2, None, b"5;9;A"),
        (3, START_TIME, None),
    ]
    publish_messages(broker, ROLES_TOPIC, [*same_hour, *cross_hour, *malformed])
    expected = as_multiset([(1, 3, 2), (2, 4, 1), (4, 1, 0)])
    run_until_crash(start)
    assert read_deliveries() == expected
    run_streams([start()])
    assert read_deliveries() == expected


def test_hot_key_detection_scans_only_the_burst_hour(
    broker, warehouse, catch_up, as_if_large, monkeypatch
):
    calls = []
    original_salt_counts = joins._salt_counts

    def spy_salt_counts(df, keys):
        hot_keys_df = original_salt_counts(df, keys)
        calls.append((df.count(), [row.id for row in hot_keys_df.collect()]))
        return hot_keys_df

    monkeypatch.setattr(joins, "_salt_counts", spy_salt_counts)
    burst_rows = messages(*["1;7;A"] * 50)
    normal_rows = messages("2;7;A", "2;8;A", first_offset=50, at=timedelta(hours=1))
    publish_messages(broker, ROLES_TOPIC, [*burst_rows, *normal_rows])
    run_streams([deliveries.start_cast_deliveries(broker, warehouse, catch_up)])
    assert calls == [(50, [1])]
    deliveries_df = (
        warehouse.table(deliveries.CAST_DELIVERIES)
        .read()
        .select("id", "messages", "actors")
    )
    assert as_multiset(deliveries_df) == as_multiset([(1, 50, 1), (2, 2, 2)])


def test_alert_is_raised_immediately_and_retracted_by_late_film_message(
    broker, warehouse, catch_up
):
    hour = timedelta(hours=1)

    def ingest_and_get_alerts(topic, rows):
        publish_messages(broker, topic, rows)
        run_streams([matching.start_role_alerts(broker, warehouse, catch_up)])
        return sorted(row.id for row in matching.standing_alerts(warehouse).collect())

    assert ingest_and_get_alerts(ROLES_TOPIC, messages("1;1;A", "2;1;A", "3;1;A")) == [
        1,
        2,
        3,
    ]
    assert ingest_and_get_alerts(MOVIES_TOPIC, messages("1", at=hour)) == [2, 3]
    assert ingest_and_get_alerts(
        MOVIES_TOPIC, messages("2", first_offset=1, at=-hour)
    ) == [3]
    assert ingest_and_get_alerts(
        MOVIES_TOPIC, messages("3", first_offset=2, at=hour + timedelta(microseconds=1))
    ) == [3]


def test_small_late_batch_does_not_read_or_rewrite_unaffected_partitions(
    broker, warehouse, catch_up
):
    start_fns = [matching.start_film_director_pairs, matching.start_role_alerts]
    start_fns += [
        partial(job, films_per_slice=1)
        for job in (deliveries.start_cast_deliveries, films.start_current_films)
    ]

    def publish_and_run(first_offset, days):
        """Publish messages for film n with a timestamp on day n, then run the jobs."""
        for topic in TOPICS:
            rows = [
                messages(
                    f"{n};1;1;1", first_offset=first_offset + n, at=timedelta(days=n)
                )[0]
                for n in days
            ]
            publish_messages(broker, topic, rows)
        run_streams(start(broker, warehouse, catch_up) for start in start_fns)

    def get_partition_files(*days):
        hours = [int(START_TIME.timestamp()) // 3600 + 24 * day for day in days]
        partition_dirs = {
            *(f"period={hour}" for hour in hours),
            *(f"slice={day}" for day in days),
        }
        return {
            path
            for path in Path(warehouse.root).rglob("*.parquet")
            if partition_dirs & set(path.parts)
        }

    publish_and_run(0, range(5))
    original_contents = {
        path: path.read_bytes() for path in get_partition_files(1, 2, 3)
    }
    assert len(original_contents) >= 15
    for path in original_contents:
        path.write_bytes(b"deliberately unreadable")
    publish_and_run(10, [0, 4])
    assert get_partition_files(1, 2, 3) == original_contents.keys()

    for path, content in original_contents.items():
        path.write_bytes(content)
    deliveries_df = (
        warehouse.table(deliveries.CAST_DELIVERIES).read().select("id", "messages")
    )
    assert dict(deliveries_df.collect()) == {0: 2, 1: 1, 2: 1, 3: 1, 4: 2}
    assert [
        row.msg_offset
        for row in sorted(warehouse.open("current_films").read().collect())
    ] == [10, 1, 2, 3, 14]
    assert warehouse.table(matching.FILM_DIRECTOR_PAIRS).read().count() == 4 + 3 + 4
    assert warehouse.open("pairable_messages").read().count() == 2 * 7


def test_stale_update_does_not_rewrite_files(broker, warehouse, catch_up):
    def ingest_and_get_files(offset):
        publish_messages(
            broker, MOVIES_TOPIC, messages("1;A;1999;9", first_offset=offset)
        )
        run_streams([films.start_current_films(broker, warehouse, catch_up)])
        return warehouse.table(films.CURRENT_FILMS).read().inputFiles()

    assert ingest_and_get_files(5) == ingest_and_get_files(4) != ingest_and_get_files(6)


def test_hot_key_pairs_are_spread_across_partitions_by_row_count(
    spark, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", 20)
    messages_df = spark.range(120).selectExpr(
        "7L AS id",
        "id AS msg_offset",
        "timestamp_seconds(id) AS msg_time",
        "'A' AS title",
        "1.0D AS score",
    )
    extra_columns = {
        "director_id": F.when(F.col("msg_offset") % 2 == 0, 1),
        "is_new": F.col("msg_offset") >= 20,
    }
    partition_sizes = dict(
        matching.find_new_pairs(messages_df.withColumns(extra_columns))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(partition_sizes.values()) == 60**2 - 10**2
        and max(partition_sizes.values()) < 60**2 / 6
    )


def test_unbounded_state_uses_rocksdb_without_changing_session_config(
    spark, broker, warehouse, catch_up
):
    publish_messages(broker, ROLES_TOPIC, messages("1;1;A"))
    stream = ingest.start_distinct_roles(broker, warehouse, catch_up)
    run_streams([stream])
    assert any(
        name.startswith("rocksdb")
        for name in stream.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_female_count_updates_as_files_arrive(warehouse, catch_up, tmp_path):
    landing_dirs = [tmp_path / "directors", tmp_path / "actors"]
    for landing_dir in landing_dirs:
        landing_dir.mkdir()
    start = partial(
        summaries.start_female_count, *map(str, landing_dirs), warehouse, catch_up
    )
    header, *actor_lines = ACTORS_CSV.splitlines(keepends=True)

    (landing_dirs[1] / "1.csv").write_text(header + "".join(actor_lines[:5]))
    run_streams([start()])
    assert warehouse.table(FEMALE_COUNT).read().isEmpty()
    (landing_dirs[0] / "1.csv").write_text(DIRECTORS_CSV)
    run_until_crash(start)
    assert as_multiset(warehouse.table(FEMALE_COUNT).read()) == as_multiset(
        [(1999, 1, 2), (2000, 1, 1)]
    )
    (landing_dirs[1] / "2.csv").write_text(header + "".join(actor_lines[5:]))
    # Simulate a restored file, which keeps its old modification time.
    os.utime(landing_dirs[1] / "2.csv", (START_TIME.timestamp(),) * 2)
    run_streams([start()])
    assert as_multiset(warehouse.table(FEMALE_COUNT).read()) == as_multiset(
        [(1999, 1, 3), (2000, 1, 1)]
    )


def test_landing_file_with_reordered_columns_is_rejected(warehouse, catch_up, tmp_path):
    (tmp_path / "actors.csv").write_text(
        "index,id,first_name,last_name,year,gender\n0,1,Ann,Lee,1999,F\n"
    )
    with pytest.raises(StreamingQueryException, match="actors.csv"):
        run_streams(
            [
                summaries.start_female_count(
                    f"{tmp_path}/d*.csv", f"{tmp_path}/a*.csv", warehouse, catch_up
                )
            ]
        )


def test_small_state_uses_fixed_partition_count_without_changing_session_config(
    spark, broker, warehouse, catch_up, configure
):
    configure("spark.sql.shuffle.partitions", 5000)
    publish_messages(broker, MOVIES_TOPIC, messages("1;A;1999;9"))
    stream = summaries.start_throughput(broker, warehouse, catch_up)
    run_streams([stream])
    assert (
        stream.lastProgress.stateOperators[0].numShufflePartitions
        == summaries.SMALL_STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"

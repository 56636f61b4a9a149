"""End-to-end CLI tests, from raw files to reports."""

import shlex
import signal
import threading

import pytest

from castledger import cli
from castledger.queries import QUERIES
from castledger.schemas import ACTORS, FEMALE_COUNT, ROLES, WAREHOUSE_TABLES
from castledger.session import DEFAULT_SETTINGS, build_session
from castledger.streaming.films import SCORES_BY_YEAR
from castledger.streaming.ingest import FEMALE_ROLES
from tests.comparing import as_multiset
from tests.samples import write_exports

PEOPLE_ARGS = "--directors {0}/directors.csv --actors {0}/actors.csv"
EXPORT_ARGS = PEOPLE_ARGS + " --genres {0}/genres.csv"
WAREHOUSE_ARGS = "--warehouse {0}/warehouse"
STREAM_ARGS = "--topics {0}/topics --checkpoints {0}/checkpoints"


@pytest.fixture(autouse=True)
def restore_settings(spark):
    unset_keys = [key for key in DEFAULT_SETTINGS if spark.conf.get(key, None) is None]
    yield
    for key in unset_keys:
        spark.conf.unset(key)


@pytest.fixture
def run(tmp_path):
    """Return a CLI runner for a temporary directory seeded with three exports and three published feeds."""

    def run_command(*args):
        cli.main(shlex.split(" ".join(args).format(tmp_path)))

    write_exports(tmp_path)
    feeds = {
        "movies": "1;Alpha;1999;8;4\n2;B;2000;;4\n",
        "roles": "1;1;Hero\n1;1;Hero\n1;3;\n",
        "directors": "1;10\n",
    }
    for name, text in feeds.items():
        (tmp_path / f"{name}.txt").write_text(text)
    run_command(
        "publish --topics {0}/topics", *[f"--{name} {{0}}/{name}.txt" for name in feeds]
    )
    return run_command


def sizes(warehouse):
    return [warehouse.table(spec).read().count() for spec in WAREHOUSE_TABLES]


def test_load_all_is_noop_after_individual_load_steps(run, warehouse):
    run("create-tables", WAREHOUSE_ARGS)
    assert sizes(warehouse) == [0] * 7
    run("load-batch --load-id initial", EXPORT_ARGS, WAREHOUSE_ARGS)
    run("ingest-topics --until-caught-up", STREAM_ARGS, WAREHOUSE_ARGS)
    assert sizes(warehouse) == [1, 3, 3, 5, 3, 2, 1]
    run("load-all --load-id initial", EXPORT_ARGS, STREAM_ARGS, WAREHOUSE_ARGS)
    assert sizes(warehouse) == [1, 3, 3, 5, 3, 2, 1]


def test_load_all_ingests_changed_exports_exactly_once(
    run, warehouse, tmp_path, capsys
):
    run("load-all", EXPORT_ARGS, STREAM_ARGS, WAREHOUSE_ARGS)
    (tmp_path / "actors.csv").write_text(
        "id,first_name,last_name,gender,year\n3,Ann,Lea,F,1999\n1,Ann,Lee,F,1999\n"
    )
    for _ in range(2):
        run("load-all", EXPORT_ARGS, STREAM_ARGS, WAREHOUSE_ARGS)
        assert warehouse.table(ACTORS).read().count() == 7
    run("resolve-actors --actors {0}/actors.csv", WAREHOUSE_ARGS)
    assert as_multiset(
        warehouse.open("person_roles").read().select("actor_id")
    ) == as_multiset([(1,)] * 3)
    run("profile-tables", WAREHOUSE_ARGS)
    assert "Count_Female_actors" in capsys.readouterr().out


def test_archive_rebuild_and_compact(run, warehouse, capsys):
    run("archive-topics --until-caught-up --archive {0}/archive", STREAM_ARGS)
    run("rebuild-tables --archive {0}/archive", WAREHOUSE_ARGS)
    run("merge-files roles", WAREHOUSE_ARGS)
    run("show-table roles", WAREHOUSE_ARGS)
    assert capsys.readouterr().out.count("Hero") == 2
    run("compact roles", WAREHOUSE_ARGS)
    assert as_multiset(warehouse.table(ROLES).read()) == as_multiset(
        [(1, 1, "Hero\n"), (1, 3, "\n")]
    )
    run("list-superseded roles", WAREHOUSE_ARGS)
    assert [line.split("/")[-2] for line in capsys.readouterr().out.splitlines()] == [
        "version=1",
        "version=2",
    ]


def test_jobs_on_people_exports(spark, run, warehouse, tmp_path):
    run("load-batch", EXPORT_ARGS, WAREHOUSE_ARGS)
    run("merge-people actors --export {0}/actors.csv", WAREHOUSE_ARGS)
    assert warehouse.table(ACTORS).read().count() == 4
    run("count-women", PEOPLE_ARGS, WAREHOUSE_ARGS)
    run("count-women --add tuesday", PEOPLE_ARGS, WAREHOUSE_ARGS)
    assert as_multiset(warehouse.table(FEMALE_COUNT).read()) == as_multiset(
        [(1999, 2, 6), (2000, 2, 2)]
    )
    run(
        "watch-exports --until-caught-up --checkpoints {0}/checkpoints",
        PEOPLE_ARGS.replace(".csv", "*.csv"),
        WAREHOUSE_ARGS,
    )
    assert as_multiset(warehouse.table(FEMALE_COUNT).read()) == as_multiset(
        [(1999, 1, 3), (2000, 1, 1)]
    )
    run("export-sorted --export {0}/actors.csv --output {0}/sorted")
    run("audit-exports --quarantine {0}/left-out", EXPORT_ARGS)
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("sorted", "left-out")
    ] == [5, 6]


def test_live_tables(run, warehouse):
    run("load-batch", EXPORT_ARGS, WAREHOUSE_ARGS)
    run(
        "keep-live female_roles scores_by_year --until-caught-up",
        STREAM_ARGS,
        WAREHOUSE_ARGS,
    )
    assert as_multiset(
        warehouse.table(FEMALE_ROLES).read().select("name")
    ) == as_multiset([("Ann Lee",)] * 2)
    assert as_multiset(warehouse.table(SCORES_BY_YEAR).read()) == as_multiset(
        [(1999, 1, 8.0, 8.0)]
    )


def test_queries_run_on_a_snapshot_of_live_inputs(spark, run, capsys):
    run("take-snapshot --snapshot {0}/snapshot --topics {0}/topics", EXPORT_ARGS)
    run("prepare-snapshot --snapshot {0}/snapshot")
    run("query top_films_per_genre --snapshot {0}/snapshot")
    assert "Alpha" in capsys.readouterr().out
    run("query female_actors_per_year --snapshot {0}/snapshot --database default")
    assert spark.table("female_actors_per_year").count() == 4
    for _ in range(2):
        run("build-table film_facts --snapshot {0}/snapshot --database default")
    assert spark.table("film_facts").collect() == [
        (1, "Alpha", 1999, 8.0, ["Comedy", "Drama"], 2, 1, 1, 1)
    ]


@pytest.mark.parametrize("kind", [signal.SIGINT, signal.SIGTERM])
def test_signal_stops_long_running_job_gracefully(spark, run, warehouse, kind):
    finished = threading.Event()

    def send_signal_after_first_batch():
        while not finished.wait(0.1):
            if any(stream.lastProgress for stream in spark.streams.active):
                signal.raise_signal(kind)
                return

    threading.Thread(target=send_signal_after_first_batch).start()
    try:
        run("ingest-topics --only roles", STREAM_ARGS, WAREHOUSE_ARGS)
    finally:
        finished.set()
    assert spark.streams.active == []
    assert warehouse.table(ROLES).read().count() == 3


def test_every_query_is_listed(capsys):
    cli.main(["list-queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_cluster_config_overrides_default_settings(spark):
    assert (
        build_session("test").conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"
    )
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")

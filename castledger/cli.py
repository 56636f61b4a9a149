"""The command line: one subcommand per job."""

from __future__ import annotations

import logging
import signal
import threading
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from castledger import catalogue
from castledger.operators.stages import stage_scope
from castledger.plans import (
    bootstrap,
    derived,
    inventory,
    loads,
    maintenance,
    publishing,
)
from castledger.plans.queries import movie_score_history
from castledger.quality.loads import audit_load
from castledger.quality.people import resolve_identities
from castledger.queries import QUERIES
from castledger.reports.queries import film_facts
from castledger.schemas import (
    ACTORS,
    DIRECTORS,
    ROLES,
    TOPICS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from castledger.session import build_session
from castledger.sources.exports import (
    ExportPaths,
    read_exports,
    read_people,
    with_line_order,
)
from castledger.sources.snapshot import Snapshot
from castledger.sources.topics import Broker, FolderBroker, KafkaBroker, RecordDump
from castledger.sources.warehouse import (
    CatalogWarehouse,
    ConnectorWarehouse,
    FolderWarehouse,
    Warehouse,
)
from castledger.streaming import archive, deliveries, films, ingest, matching, summaries
from castledger.streaming.runner import (
    DEFAULT_INTERVAL,
    StopCondition,
    StreamSettings,
    run_streams,
)

STREAMING_TABLES = {
    ingest.DISTINCT_ROLES.name: ingest.start_distinct_roles,
    ingest.FEMALE_ROLES.name: ingest.start_female_roles,
    films.CURRENT_FILMS.name: films.start_current_films,
    films.SCORES_BY_YEAR.name: films.start_scores_by_year,
    deliveries.CAST_DELIVERIES.name: deliveries.start_cast_deliveries,
    summaries.TOPIC_THROUGHPUT.name: summaries.start_throughput,
    matching.FILM_DIRECTOR_PAIRS.name: matching.start_film_director_pairs,
    matching.ROLE_ALERTS.name: matching.start_role_alerts,
}
TABLES_PARTITIONED_BY_FILM = [
    films.CURRENT_FILMS.name,
    films.SCORES_BY_YEAR.name,
    deliveries.CAST_DELIVERIES.name,
]

BATCH_TABLES = {"film_facts": film_facts, "movie_score_history": movie_score_history}

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("castledger").setLevel(logging.INFO)
    if args.command == "list-queries":
        for name, function in QUERIES.items():
            print(f"{name:31} {function.__doc__.splitlines()[0]}")
    else:
        with stage_scope():
            args.job(build_session(f"castledger {args.command}", dict(args.conf)), args)


def create_tables(spark: SparkSession, args: Namespace) -> None:
    """Create whichever of the seven warehouse tables are absent."""
    _create_warehouse(spark, args).ensure_all()


def load_batch(spark: SparkSession, args: Namespace) -> None:
    """Load the three CSV exports into directors, actors, movies_genres and female_count."""
    loads.load_batch(
        spark,
        _get_export_paths(args),
        _create_warehouse(spark, args),
        args.mode,
        args.load_id,
        args.sort,
    )


def load_all(spark: SparkSession, args: Namespace) -> None:
    """Create the tables, load the exports, catch up with the topics, and show control totals."""
    broker = _create_broker(spark, args)
    warehouse = _create_warehouse(spark, args)
    bootstrap.load_warehouse(
        spark,
        _get_export_paths(args),
        broker,
        warehouse,
        args.checkpoints,
        args.load_id,
    ).show()


def publish(spark: SparkSession, args: Namespace) -> None:
    """Send every line of the feed files to their topics."""
    files = {topic: path for topic in TOPICS if (path := getattr(args, topic.name))}
    publishing.publish_files(spark, files, _create_broker(spark, args))


def ingest_topics(spark: SparkSession, args: Namespace) -> None:
    """Stream the topics into movies, roles and movies_directors."""
    with _stop_on_signal() as until:
        ingest.ingest_topics(
            _create_broker(spark, args),
            _create_warehouse(spark, args),
            _get_stream_settings(args),
            [topic for topic in TOPICS if topic.name in args.only],
            until,
            strip_terminator=args.strip_terminator,
            keep_offset=args.keep_offset,
            keep_partition=args.keep_partition,
            quarantine=args.quarantine,
        )


def keep_live(spark: SparkSession, args: Namespace) -> None:
    """Keep derived tables current from the topics."""
    broker = _create_broker(spark, args)
    warehouse = _create_warehouse(spark, args)
    settings = _get_stream_settings(args)
    options = dict.fromkeys(
        TABLES_PARTITIONED_BY_FILM, {"films_per_slice": args.films_per_slice}
    )
    starts = (
        STREAMING_TABLES[name](broker, warehouse, settings, **options.get(name, {}))
        for name in args.tables
    )
    with _stop_on_signal() as until:
        run_streams(starts, until)


def watch_exports(spark: SparkSession, args: Namespace) -> None:
    """Keep female_count current while people exports land in two folders."""
    warehouse = _create_warehouse(spark, args)
    with _stop_on_signal() as until:
        run_streams(
            [
                summaries.start_female_count(
                    args.directors, args.actors, warehouse, _get_stream_settings(args)
                )
            ],
            until,
        )


def archive_topics(spark: SparkSession, args: Namespace) -> None:
    """Copy every raw message into an archive by topic and date."""
    with _stop_on_signal() as until:
        run_streams(
            [
                archive.start_archive(
                    _create_broker(spark, args),
                    args.archive,
                    _get_stream_settings(args),
                )
            ],
            until,
        )


def rebuild_tables(spark: SparkSession, args: Namespace) -> None:
    """Replace movies, roles and movies_directors by what an archive holds."""
    archive.rebuild_tables(
        archive.read_archive(spark, args.archive), _create_warehouse(spark, args)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table in few files and without its repeated rows."""
    maintenance.compact(_create_warehouse(spark, args).open(args.table))


def merge_files(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table in few files, keeping every row."""
    maintenance.merge_files(_create_warehouse(spark, args).open(args.table))


def show_table(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a table."""
    _create_warehouse(spark, args).open(args.table).read().show(MAX_DISPLAY_ROWS)


def profile_tables(spark: SparkSession, args: Namespace) -> None:
    """Print the nulls, blanks, distinct values and range of every column of the seven tables."""
    inventory.profile_columns(_create_warehouse(spark, args)).orderBy(
        "table_name", "column_name"
    ).show(MAX_DISPLAY_ROWS)


def list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List a table's folders whose rows have been replaced."""
    for folder in _create_warehouse(spark, args).open(args.table).superseded():
        print(folder.path)


def merge_people(spark: SparkSession, args: Namespace) -> None:
    """Merge a later export into actors or directors by id."""
    export = with_line_order(read_people(spark, args.export))
    merged = maintenance.merge_people(
        _create_warehouse(spark, args).open(args.table), export
    )
    merged.groupBy("origin").count().show()


def resolve_actors(spark: SparkSession, args: Namespace) -> None:
    """Unite the actor ids that seem to be one person, and copy the roles table with the united ids."""
    warehouse = _create_warehouse(spark, args)
    resolve_identities(
        read_people(spark, args.actors), warehouse.table(ROLES).read(), warehouse
    )


def count_women(spark: SparkSession, args: Namespace) -> None:
    """Build a female_count that later exports can be added to, or add one to it."""
    exports = read_people(spark, args.directors), read_people(spark, args.actors)
    if args.add:
        maintenance.refresh_female_count(
            _create_warehouse(spark, args), *exports, args.add
        )
    else:
        maintenance.build_female_count(_create_warehouse(spark, args), *exports)


def export_sorted(spark: SparkSession, args: Namespace) -> None:
    """Write the cleaned people of an export as files in one global order."""
    derived.export_sorted_people(read_people(spark, args.export), args.output)


def audit_exports(spark: SparkSession, args: Namespace) -> None:
    """Count the export rows that a load takes and leaves out, and save the latter."""
    audit_load(read_exports(spark, _get_export_paths(args)), args.quarantine).show()


def take_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Save the raw exports and topics as a snapshot for the queries."""
    Snapshot(spark, args.snapshot).capture(
        read_exports(spark, _get_export_paths(args)), _create_broker(spark, args)
    )


def prepare_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Save a snapshot's films, credits and people once, for all later queries on it."""
    catalogue.prepare_snapshot(spark, args.snapshot)


def build_table(spark: SparkSession, args: Namespace) -> None:
    """Build film_facts or movie_score_history from a snapshot, replacing an earlier build."""
    BATCH_TABLES[args.table](spark, args.snapshot, _create_warehouse(spark, args))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit or model on a snapshot."""
    result = QUERIES[args.name](spark, args.snapshot)
    if args.warehouse or args.database or args.connector:
        _create_warehouse(spark, args).ensure(
            TableSpec(args.name, result.schema.toNullable())
        ).replace(result)
    else:
        result.show(MAX_DISPLAY_ROWS)


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.warehouse:
        return FolderWarehouse(spark, args.warehouse)
    if args.database:
        return CatalogWarehouse(spark, args.database)
    return ConnectorWarehouse(spark, args.connector, dict(args.connector_option))


def _create_broker(spark: SparkSession, args: Namespace) -> Broker:
    if args.topics:
        return FolderBroker(spark, args.topics)
    if args.kafka_dump:
        return RecordDump(spark, args.kafka_dump)
    return KafkaBroker(spark, args.kafka, dict(args.kafka_option))


def _get_export_paths(args: Namespace) -> ExportPaths:
    return ExportPaths(args.directors, args.actors, args.genres)


def _get_stream_settings(args: Namespace) -> StreamSettings:
    return StreamSettings(args.checkpoints, args.interval, args.until_caught_up)


@contextmanager
def _stop_on_signal() -> Iterator[StopCondition]:
    """Turn Ctrl-C and a scheduler's termination signal into a request to stop the streams."""
    signalled = threading.Event()
    former = {
        kind: signal.signal(kind, lambda *_: signalled.set())
        for kind in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield lambda _stream: signalled.is_set()
    finally:
        for kind, handler in former.items():
            signal.signal(kind, handler)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="castledger",
        description="Load, check and analyse a film catalogue with Spark.",
    )
    _add_key_value_arg(parser, "--conf", "a Spark setting")
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        job: Callable, *argument_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for add_arguments in argument_groups:
            add_arguments(command)
        return command

    add(create_tables, _any_warehouse)
    add(profile_tables, _any_warehouse)
    add(resolve_actors, _any_warehouse).add_argument(
        "--actors", metavar="CSV", required=True
    )
    add(load_all, _three_exports, _topics, _any_warehouse, _checkpoints, _load_id)
    add(watch_exports, _people_exports, _folder_warehouse, _schedule)

    command = add(load_batch, _three_exports, _any_warehouse, _load_id)
    command.add_argument("--mode", choices=loads.WRITE_MODES, default="append")
    command.add_argument(
        "--sort",
        action="store_true",
        help="write each table in the order of its ids or years",
    )

    command = add(publish, _topics)
    for topic in TOPICS:
        command.add_argument(
            f"--{topic.name}", metavar="FILE", help=f"lines for the topic {topic.name}"
        )

    command = add(ingest_topics, _topics, _any_warehouse, _schedule)
    names = [topic.name for topic in TOPICS]
    command.add_argument(
        "--only", nargs="+", choices=names, default=names, help="the topics to load"
    )
    command.add_argument(
        "--strip-terminator",
        action="store_true",
        help="remove line feeds and blank roles",
    )
    command.add_argument(
        "--keep-offset", action="store_true", help="store each row's message offset"
    )
    command.add_argument(
        "--keep-partition",
        action="store_true",
        help="store each row's partition and offset there",
    )
    command.add_argument(
        "--quarantine", action="store_true", help="keep the rejected messages"
    )

    command = add(keep_live, _topics, _folder_warehouse, _schedule)
    command.add_argument("tables", nargs="+", choices=STREAMING_TABLES)
    command.add_argument(
        "--films-per-slice",
        type=int,
        metavar="N",
        help="the most films that one change rewrites",
    )

    add(archive_topics, _topics, _schedule).add_argument(
        "--archive", metavar="FOLDER", required=True
    )
    add(rebuild_tables, _any_warehouse).add_argument(
        "--archive", metavar="FOLDER", required=True
    )
    add(compact, _folder_warehouse).add_argument(
        "table", choices=[spec.name for spec in WAREHOUSE_TABLES]
    )
    for job in (merge_files, show_table, list_superseded):
        add(job, _folder_warehouse).add_argument("table")

    command = add(merge_people, _folder_warehouse)
    command.add_argument("table", choices=[ACTORS.name, DIRECTORS.name])
    command.add_argument("--export", metavar="CSV", required=True)

    command = add(count_women, _people_exports, _folder_warehouse)
    command.add_argument(
        "--add", metavar="LOAD_ID", help="add these exports to the counts, once per id"
    )

    command = add(export_sorted)
    command.add_argument("--export", metavar="CSV", required=True)
    command.add_argument("--output", metavar="FOLDER", required=True)

    add(audit_exports, _three_exports).add_argument(
        "--quarantine", metavar="FOLDER", required=True
    )
    add(take_snapshot, _three_exports, _topics, _snapshot)
    add(prepare_snapshot, _snapshot)
    add(build_table, _snapshot, _any_warehouse).add_argument(
        "table", choices=BATCH_TABLES
    )

    command = add(query, _snapshot)
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see list-queries"
    )
    _any_warehouse(command, required=False)

    commands.add_parser("list-queries", help="List the queries.")
    return parser


def _people_exports(command: ArgumentParser) -> None:
    command.add_argument("--directors", metavar="CSV", required=True)
    command.add_argument("--actors", metavar="CSV", required=True)


def _three_exports(command: ArgumentParser) -> None:
    _people_exports(command)
    command.add_argument("--genres", metavar="CSV", required=True)


def _load_id(command: ArgumentParser) -> None:
    command.add_argument(
        "--load-id",
        help="names a load into --warehouse, so that a restart skips finished tables",
    )


def _snapshot(command: ArgumentParser) -> None:
    command.add_argument("--snapshot", metavar="FOLDER", required=True)


def _folder_warehouse(command: ArgumentParser) -> None:
    command.add_argument("--warehouse", metavar="FOLDER", required=True)


def _any_warehouse(command: ArgumentParser, required: bool = True) -> None:
    target = command.add_mutually_exclusive_group(required=required)
    target.add_argument(
        "--warehouse", metavar="FOLDER", help="store tables as Parquet folders"
    )
    target.add_argument(
        "--database", metavar="NAME", help="store tables in the Spark catalog"
    )
    target.add_argument(
        "--connector", metavar="FORMAT", help="store tables through a connector"
    )
    _add_key_value_arg(
        command,
        "--connector-option",
        "a connector option; {table} stands for the table's name",
    )


def _topics(command: ArgumentParser) -> None:
    broker = command.add_mutually_exclusive_group(required=True)
    broker.add_argument(
        "--topics", metavar="FOLDER", help="topics kept as Parquet folders"
    )
    broker.add_argument("--kafka", metavar="SERVERS", help="topics on a Kafka cluster")
    broker.add_argument(
        "--kafka-dump",
        metavar="FOLDER",
        help="Kafka's records, saved as Parquet by topic",
    )
    _add_key_value_arg(command, "--kafka-option", "an option of the Kafka connector")


def _checkpoints(command: ArgumentParser) -> None:
    command.add_argument(
        "--checkpoints",
        metavar="FOLDER",
        required=True,
        help="keeps the streams' progress",
    )


def _schedule(command: ArgumentParser) -> None:
    _checkpoints(command)
    command.add_argument(
        "--interval",
        default=DEFAULT_INTERVAL,
        help="between micro-batches (%(default)s)",
    )
    command.add_argument(
        "--until-caught-up",
        action="store_true",
        help="end after what has arrived so far",
    )


def _add_key_value_arg(parser: ArgumentParser, flag: str, purpose: str) -> None:
    parser.add_argument(
        flag, type=_pair, action="append", default=[], metavar="KEY=VALUE", help=purpose
    )


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value

"""Batch load of three CSV exports into ``directors``, ``actors``, ``movies_genres`` and ``female_count``."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal, get_args

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from castledger.operators.rows import with_literal_columns, with_scan_position
from castledger.plans.cleaning import (
    clean_genres,
    clean_people,
    female_count,
    filter_by_gender,
)
from castledger.schemas import (
    ACTORS,
    BATCH_TABLES,
    DIRECTORS,
    FEMALE_COUNT,
    MOVIES_GENRES,
    TableSpec,
)
from castledger.sources.exports import (
    ExportPaths,
    Exports,
    read_exports,
    read_genres,
    read_people,
)
from castledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

WriteMode = Literal["append", "overwrite"]
WRITE_MODES = get_args(WriteMode)

SORT_KEYS = {DIRECTORS: "id", ACTORS: "id", MOVIES_GENRES: "id", FEMALE_COUNT: "year"}


def load_batch(
    spark: SparkSession,
    paths: ExportPaths,
    warehouse: Warehouse,
    mode: WriteMode = "append",
    load_id: str | None = None,
    sort: bool = False,
) -> list[str]:
    """Load the three CSV exports into the four batch tables; see ``store_exports``."""
    return store_exports(read_exports(spark, paths), warehouse, mode, load_id, sort)


def store_exports(
    exports: Exports,
    warehouse: Warehouse,
    mode: WriteMode = "append",
    load_id: str | None = None,
    sort: bool = False,
) -> list[str]:
    """Create the four batch tables if needed, write them sequentially, and return the names of those written.

    In a folder warehouse, rerunning with the same ``load_id`` skips the tables already written, so the
    load is idempotent and can be resumed after a failure. Without an id, every call is a new load.
    Other warehouses can't guarantee idempotency and reject a ``load_id``.

    With ``sort``, the output files of each write are ordered by ``SORT_KEYS``, nulls first.
    """
    return list(iter_table_writes(exports, warehouse, mode, load_id, sort))


def check_load_id(warehouse: Warehouse, load_id: str | None) -> None:
    if load_id and not warehouse.records_loads:
        raise ValueError(
            "only a folder warehouse records load ids; here a repeated load would be stored again"
        )


def iter_table_writes(
    exports: Exports,
    warehouse: Warehouse,
    mode: WriteMode = "append",
    load_id: str | None = None,
    sort: bool = False,
) -> Iterator[str]:
    """Run ``store_exports`` lazily: each iteration writes one table and yields its name."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    check_load_id(warehouse, load_id)
    with _cache_female_rows(exports.directors) as directors, _cache_female_rows(
        exports.actors
    ) as actors:
        dfs_by_table = {
            DIRECTORS: clean_people(directors),
            ACTORS: clean_people(actors),
            MOVIES_GENRES: clean_genres(exports.genres),
            FEMALE_COUNT: female_count(directors, actors),
        }
        for table in warehouse.ensure_all(BATCH_TABLES):
            write = table.append if mode == "append" else table.replace
            df = dfs_by_table[table.spec]
            if write(_sort_by_key(df, SORT_KEYS[table.spec]) if sort else df, load_id):
                log.info("stored %s (%s)", table.spec.name, mode)
                yield table.spec.name
            else:
                log.info("%s already holds load %s", table.spec.name, load_id)


@contextmanager
def _cache_female_rows(export: DataFrame) -> Iterator[DataFrame]:
    """Yield the people export with its female rows cached for both the people table and ``female_count``.

    The first write materializes the cache. It grows with the export, so it is persisted to executor disk.
    """
    # Make the plan unique: identical plans share a cache, but another load of this folder may have listed other files.
    tagged_df = with_literal_columns(export, _load=uuid.uuid4().hex)
    female_df = filter_by_gender(tagged_df).persist(StorageLevel.DISK_ONLY)
    try:
        yield tagged_df
    finally:
        female_df.unpersist()


def _sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort by ``key``, breaking ties by scan position so that skewed keys are spread across files."""
    return with_scan_position(df).orderBy(key, "_position").drop("_position")


def load_directors(spark: SparkSession, path: str, warehouse: Warehouse) -> DataFrame:
    """Append a directors export to ``directors`` only, and return the table sorted by id."""
    return _append(
        warehouse, DIRECTORS, clean_people(read_people(spark, path))
    ).orderBy("id")


def load_actors(spark: SparkSession, path: str, warehouse: Warehouse) -> DataFrame:
    """Append an actors export to ``actors`` only, and return the table sorted by id."""
    return _append(warehouse, ACTORS, clean_people(read_people(spark, path))).orderBy(
        "id"
    )


def load_genres(spark: SparkSession, path: str, warehouse: Warehouse) -> DataFrame:
    """Append a genres export to ``movies_genres`` only, and return the table sorted by id."""
    return _append(
        warehouse, MOVIES_GENRES, clean_genres(read_genres(spark, path))
    ).orderBy("id")


def load_female_count(
    spark: SparkSession, directors_path: str, actors_path: str, warehouse: Warehouse
) -> DataFrame:
    """Append the yearly counts of two people exports to ``female_count``, and return the table sorted by year."""
    counts = female_count(
        read_people(spark, directors_path), read_people(spark, actors_path)
    )
    return _append(warehouse, FEMALE_COUNT, counts).orderBy("year")


def _append(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> DataFrame:
    table = warehouse.ensure(spec)
    table.append(df)
    return table.read()

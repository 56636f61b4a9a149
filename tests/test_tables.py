"""Tests for table read consistency during and after failed, repeated and concurrent writes."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from castledger.operators.rows import replace_by_key
from castledger.schemas import (
    BIGINT,
    MOVIES,
    STRING,
    WAREHOUSE_TABLES,
    TableSpec,
    schema_of,
)
from castledger.sources.folder_tables import ConcurrentWriteError, SchemaMismatchError
from castledger.sources.tables import conform_to_schema
from castledger.sources.warehouse import CatalogWarehouse, ConnectorWarehouse
from tests.comparing import as_multiset

NOTES = TableSpec("notes", schema_of(id=BIGINT, note=STRING))


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), NOTES.schema)


@pytest.fixture
def failing_rows(spark):
    note = F.when(F.col("id") < 99, "fine").otherwise(
        F.raise_error(F.lit("disk on fire"))
    )
    return spark.range(100, numPartitions=4).withColumn("note", note)


@pytest.fixture(params=["folder", "catalog", "connector"])
def any_warehouse(request, spark, warehouse, tmp_path):
    if request.param == "catalog":
        spark.sql(f"CREATE DATABASE {tmp_path.name}")
        return CatalogWarehouse(spark, tmp_path.name)
    if request.param == "connector":
        return ConnectorWarehouse(spark, "orc", {"path": f"{tmp_path}/{{table}}"})
    return warehouse


def test_rows_are_conformed_to_table_schema(spark, either_ansi_mode):
    df = spark.createDataFrame(
        [(7.3, "x", 1, "Alpha")], "score float, spare string, id int, title string"
    )
    conformed_df = conform_to_schema(df, MOVIES)
    assert conformed_df.schema == MOVIES.schema
    assert as_multiset(conformed_df) == as_multiset(
        [(None, 1, "Alpha", None, 7.300000190734863, None)]
    )


def test_new_tables_are_empty_with_declared_schema(any_warehouse):
    for table in any_warehouse.ensure_all():
        assert table.read().schema == table.spec.schema
        assert table.read().isEmpty()
    assert len(WAREHOUSE_TABLES) == 7


def test_append_replace_and_ensure_existing_table(any_warehouse, notes):
    table = any_warehouse.ensure(NOTES)
    table.append(notes((1, "a")))
    table.append(notes((1, "a"), (None, None)))
    assert as_multiset(any_warehouse.ensure(NOTES).read()) == as_multiset(
        [(1, "a"), (1, "a"), (None, None)]
    )
    table.replace(notes((2, "b")))
    assert as_multiset(table.read()) == as_multiset([(2, "b")])


def test_load_is_idempotent_even_after_rewrite(warehouse, notes):
    table = warehouse.ensure(NOTES)
    assert table.append(notes((1, "a")), "monday")
    assert not table.append(notes((1, "a")), "monday")
    table.rewrite(lambda df: df)
    assert not warehouse.table(NOTES).append(notes((1, "a")), "monday")
    assert as_multiset(table.read()) == as_multiset([(1, "a")])


@pytest.mark.parametrize("load_id", ["../escape", "a*", "a b"])
def test_rejects_path_unsafe_load_id(warehouse, notes, load_id):
    with pytest.raises(ValueError, match="load id"):
        warehouse.ensure(NOTES).append(notes(), load_id)


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(warehouse, notes, failing_rows, write):
    table = warehouse.ensure(NOTES)
    table.append(notes((1, "a")))
    with pytest.raises(Exception, match="disk on fire"):
        getattr(table, write)(failing_rows, "doomed")
    assert as_multiset(table.read()) == as_multiset([(1, "a")])
    assert not table.holds("doomed")


def test_orphaned_staging_directory_is_neither_read_nor_removed(warehouse, notes):
    table = warehouse.ensure(NOTES)
    staging_dir = Path(warehouse.root) / "notes" / "_draft-0123"
    notes((9, "half")).write.parquet(str(staging_dir))
    table.append(notes((1, "a")))
    assert as_multiset(table.read()) == as_multiset([(1, "a")])
    assert staging_dir.exists()


def test_concurrent_appends_succeed(warehouse, notes):
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda note_id: warehouse.ensure(NOTES).append(notes((note_id, "a"))),
                range(4),
            )
        )
    assert as_multiset(warehouse.table(NOTES).read()) == as_multiset(
        [(note_id, "a") for note_id in range(4)]
    )


def test_rewrite_aborts_on_concurrent_append(warehouse, notes):
    table = warehouse.ensure(NOTES)

    def append_during_rewrite(df):
        table.append(notes((2, "late")))
        return df

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(append_during_rewrite)
    assert as_multiset(table.read()) == as_multiset([(2, "late")])


def test_write_fails_on_schema_mismatch(warehouse, notes):
    warehouse.ensure(NOTES.with_leading("msg_offset"))
    with pytest.raises(SchemaMismatchError, match="msg_offset"):
        warehouse.ensure(NOTES).append(notes((1, "a")))


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="no table"):
        warehouse.table(NOTES).read()


def test_refresh_removes_only_its_own_old_versions(warehouse, notes):
    warehouse.ensure(NOTES).replace(notes((0, "earlier job")))
    table = warehouse.table(NOTES)
    for note_id in range(4):
        table.refresh(notes((note_id, "live")))
    assert as_multiset(table.read()) == as_multiset([(3, "live")])
    assert {
        path.name[-1] for path in Path(warehouse.root).glob("notes/version=*")
    } == set("0145")


def test_upsert_rewrites_only_affected_partitions(warehouse, notes):
    table = warehouse.ensure_sliced(NOTES, F.floor(F.col("id") / 10))

    def upsert(*rows):
        return table.upsert(
            notes(*rows),
            lambda existing_df, updates_df: replace_by_key(
                existing_df, updates_df, ["id"]
            ),
        )

    assert upsert((-1, "a"), (11, "a"), (12, "a")) == {-1, 1}
    for note in "bcd":
        assert upsert((11, note)) == {1}
    assert upsert() == set()
    assert (
        as_multiset(table.read())
        == as_multiset(warehouse.table(NOTES).read())
        == as_multiset([(-1, "a"), (11, "d"), (12, "a")])
    )
    assert as_multiset(table.read({-1, 5})) == as_multiset([(-1, "a")])
    retained_partitions = {
        (path.parent.name, path.name)
        for path in Path(warehouse.root).glob("notes/*/slice=*")
    }
    assert retained_partitions == {
        ("version=1", "slice=-1"),
        ("version=3", "slice=1"),
        ("version=4", "slice=1"),
    }


def test_join_with_missing_partitions_does_not_evaluate_other_side(
    warehouse, notes, failing_rows
):
    table = warehouse.ensure_sliced(NOTES, F.floor(F.col("id") / 10))
    table.upsert(notes((1, "a")), lambda _, updates_df: updates_df)
    joined_df = table.read({5}).join(F.broadcast(failing_rows), "note", "left_semi")
    assert joined_df.collect() == [] and table.read({5}).schema == NOTES.schema


def test_connector_tables_cannot_share_one_target(spark):
    with pytest.raises(ValueError, match="share a target"):
        ConnectorWarehouse(spark, "orc", {"path": "/everything"})


def test_partitioned_table_rejects_different_partitioning(warehouse):
    warehouse.ensure_sliced(NOTES, F.floor(F.col("id") / 10), "10 ids per slice")
    with pytest.raises(SchemaMismatchError, match="20 ids per slice"):
        warehouse.ensure_sliced(NOTES, F.floor(F.col("id") / 20), "20 ids per slice")


def test_retried_load_writes_only_missing_periods_even_after_rewrite(warehouse, notes):
    table = warehouse.ensure_periods(NOTES, F.col("id"))
    rows = [(-1, "a"), (1, "b"), (5, "c")]
    assert table.append(notes(rows[0]), "first") == {-1}
    warehouse.table(NOTES).rewrite(lambda df: df)
    assert table.append(notes(*rows), "first") == {-1, 1, 5}
    assert as_multiset(warehouse.table(NOTES).read()) == as_multiset(rows)
    assert (
        as_multiset(table.read([0], margin=1)) == as_multiset(rows[:2])
        and table.read([3]).isEmpty()
    )

"""Tests for the batch load, load audit and table maintenance jobs."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from castledger.plans import loads, steps
from castledger.plans.cleaning import clean_genres, clean_people, female_count
from castledger.plans.derived import export_sorted_people
from castledger.plans.inventory import compute_control_totals, with_storage_order
from castledger.plans.maintenance import (
    build_female_count,
    compact,
    merge_people,
    refresh_female_count,
)
from castledger.quality.loads import audit_load
from castledger.reports.queries import female_actors_per_year, female_directors_per_year
from castledger.schemas import ACTORS, ACTORS_HEADER, BATCH_TABLES, FEMALE_COUNT, ROLES
from castledger.sources.exports import (
    MissingColumnsError,
    parse_csv_lines,
    read_exports,
)
from castledger.sources.snapshot import Snapshot
from castledger.sources.warehouse import CatalogWarehouse
from tests.comparing import as_multiset
from tests.samples import ACTORS_CSV, write_exports

SINGLE_LOAD_ROWS = {
    "directors": [
        (10, "Gia Uhl", 1999, "F"),
        (13, "Joy West", None, "F"),
        (14, "Kay Young", 1980, "F"),
    ],
    "actors": [
        (None, "Fay Tan", 2001, "F"),
        (1, "Ann Lee", 1999, "F"),
        (1, "Ann Lee", 1999, "F"),
        (5, "Di Poe", 2000, "F"),
        (6, "Eve Sun", None, "F"),
    ],
    "movies_genres": [
        (1, "Drama", 1999),
        (1, "Comedy", 1999),
        (3, "Action, Short", None),
    ],
    "female_count": [(1999, 1, 3), (2000, 1, 1)],
}


@pytest.fixture
def paths(tmp_path):
    return write_exports(tmp_path)


@pytest.fixture
def people_lines(spark):
    def parse(*lines):
        numbered_lines = [(line_no, f"0,{line}") for line_no, line in enumerate(lines)]
        return parse_csv_lines(
            spark.createDataFrame(numbered_lines, "line_no long, line string"),
            ACTORS_HEADER,
        )

    return parse


def content(warehouse):
    return {
        spec.name: as_multiset(warehouse.table(spec).read()) for spec in BATCH_TABLES
    }


def expected_rows_after_loads(num_loads):
    return {
        name: as_multiset(rows * num_loads) for name, rows in SINGLE_LOAD_ROWS.items()
    }


def test_single_load_populates_all_tables(spark, paths, warehouse, either_ansi_mode):
    assert loads.load_batch(spark, paths, warehouse) == list(SINGLE_LOAD_ROWS)
    assert content(warehouse) == expected_rows_after_loads(1)


def test_repeated_load_appends_unless_mode_is_overwrite(spark, paths, warehouse):
    loads.load_batch(spark, paths, warehouse)
    loads.load_batch(spark, paths, warehouse)
    assert content(warehouse) == expected_rows_after_loads(2)
    assert as_multiset(
        compute_control_totals(warehouse, [ACTORS, FEMALE_COUNT])
    ) == as_multiset([("actors", 10, 4, 2, 26), ("female_count", 4, 2, 0, 0)])
    loads.load_batch(spark, paths, warehouse, "overwrite")
    assert content(warehouse) == expected_rows_after_loads(1)


@pytest.mark.parametrize("mode", loads.WRITE_MODES)
def test_retried_load_skips_completed_tables(spark, paths, warehouse, mode):
    exports = read_exports(spark, paths)
    failing_exports = replace(
        exports,
        genres=exports.genres.withColumn(
            "year", F.raise_error(F.lit("cut off")).cast("string")
        ),
    )
    with pytest.raises(Exception, match="cut off"):
        loads.store_exports(failing_exports, warehouse, mode, "monday")
    assert content(warehouse) == {
        **expected_rows_after_loads(1),
        "movies_genres": as_multiset([]),
        "female_count": as_multiset([]),
    }

    assert loads.load_batch(spark, paths, warehouse, mode, "monday") == [
        "movies_genres",
        "female_count",
    ]
    assert loads.load_batch(spark, paths, warehouse, mode, "monday") == []
    assert content(warehouse) == expected_rows_after_loads(1)


def test_load_reads_each_people_export_once(spark, paths, warehouse):
    source_files = {"directors": paths.directors, "actors": paths.actors}
    for table_name in loads.iter_table_writes(read_exports(spark, paths), warehouse):
        if table_name in source_files:
            Path(source_files[table_name]).write_text("")
    assert content(warehouse) == expected_rows_after_loads(1)


def test_load_reads_new_files_while_earlier_load_is_in_progress(
    spark, paths, warehouse, tmp_path
):
    landing_dir = tmp_path / "landed"
    other_warehouse = replace(warehouse, root=str(tmp_path / "other"))
    landing_dir.mkdir()
    paths = replace(paths, actors=str(landing_dir))
    (landing_dir / "1.csv").write_text(ACTORS_CSV)
    first_load = loads.iter_table_writes(read_exports(spark, paths), warehouse)
    assert [next(first_load), next(first_load)] == ["directors", "actors"]
    (landing_dir / "2.csv").write_text(ACTORS_CSV)
    loads.load_batch(spark, paths, other_warehouse)
    assert list(first_load) == ["movies_genres", "female_count"]
    assert (
        content(warehouse) == expected_rows_after_loads(1)
        and content(other_warehouse)["actors"] == expected_rows_after_loads(2)["actors"]
    )


def test_load_unpersists_cached_data_on_success_and_failure(spark, paths, warehouse):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    exports = read_exports(spark, paths)
    initial_rdd_ids = set(get_cached_rdds())
    loads.store_exports(exports, warehouse)
    failing_exports = replace(
        exports,
        genres=exports.genres.withColumn(
            "year", F.raise_error(F.lit("cut off")).cast("string")
        ),
    )
    with pytest.raises(Exception, match="cut off"):
        loads.store_exports(failing_exports, warehouse)
    assert set(get_cached_rdds()) <= initial_rdd_ids


@pytest.mark.parametrize("source", ["hostile_snapshot", "empty_snapshot"])
def test_load_applies_cleaning_rules_to_adversarial_or_empty_input(
    request, spark, warehouse, source
):
    exports = Snapshot(spark, request.getfixturevalue(source)).exports
    loads.store_exports(exports, warehouse)
    assert content(warehouse) == {
        "directors": as_multiset(clean_people(exports.directors)),
        "actors": as_multiset(clean_people(exports.actors)),
        "movies_genres": as_multiset(clean_genres(exports.genres)),
        "female_count": as_multiset(female_count(exports.directors, exports.actors)),
    }


def test_female_count_includes_row_with_empty_quoted_name(spark, paths, warehouse):
    # Synthetic record: a valid line that the CSV parser splits incorrectly when the name columns are pruned.
    Path(paths.actors).write_text(ACTORS_CSV + '8,9,"",",",F,2000\n')
    loads.load_batch(spark, paths, warehouse)
    assert content(warehouse) == {
        **expected_rows_after_loads(1),
        "female_count": as_multiset([(1999, 1, 3), (2000, 1, 2)]),
    }


def test_invalid_arguments_are_rejected_before_any_write(spark, paths, warehouse):
    with pytest.raises(MissingColumnsError):
        loads.load_batch(spark, replace(paths, genres=paths.actors), warehouse)
    with pytest.raises(ValueError, match="mode"):
        loads.load_batch(spark, paths, warehouse, "upsert")
    assert not Path(warehouse.root).exists()


def test_single_table_loads_return_sorted_rows(spark, paths, warehouse):
    assert (
        loads.load_directors(spark, paths.directors, warehouse).collect()
        == SINGLE_LOAD_ROWS["directors"]
    )
    assert (
        loads.load_actors(spark, paths.actors, warehouse).collect()
        == SINGLE_LOAD_ROWS["actors"]
    )
    assert [
        row.id for row in loads.load_genres(spark, paths.genres, warehouse).collect()
    ] == [1, 1, 3]
    counts_df = loads.load_female_count(spark, paths.directors, paths.actors, warehouse)
    assert counts_df.collect() == SINGLE_LOAD_ROWS["female_count"]


@pytest.mark.parametrize(
    "query",
    [female_actors_per_year, female_directors_per_year, steps.largest_genre_years],
)
def test_counts_are_sorted_descending(spark, small_snapshot, query):
    counts = [row[-1] for row in query(spark, small_snapshot).collect()]
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1]


def sort_nulls_first(values):
    return sorted(values, key=lambda value: (value is not None, value))


def test_genres_are_sorted_by_id_with_nulls_first(spark, hostile_snapshot):
    ids = [row.id for row in steps.genres_by_id(spark, hostile_snapshot).collect()]
    assert ids == sort_nulls_first(ids) and ids[0] is None


def test_sorted_load_is_globally_ordered_across_files(
    spark, hostile_snapshot, warehouse, as_if_large
):
    loads.store_exports(Snapshot(spark, hostile_snapshot).exports, warehouse, sort=True)
    for spec, sort_key in loads.SORT_KEYS.items():
        files = sorted(Path(warehouse.root, spec.name).rglob("*.parquet"))
        keys = [
            value
            for path in files
            for value in pq.ParquetFile(path).read()[sort_key].to_pylist()
        ]
        assert len(files) > 1 and keys == sort_nulls_first(keys)
        positions_df = with_storage_order(
            warehouse.table(spec).read(), sort_key
        ).select(sort_key, "place")
        assert as_multiset(positions_df) == as_multiset(
            [(value, keys.index(value) + 1) for value in keys]
        )


def test_load_id_is_rejected_when_warehouse_does_not_support_it(spark, paths):
    with pytest.raises(ValueError, match="records load ids"):
        loads.load_batch(
            spark, paths, CatalogWarehouse(spark, "default"), load_id="monday"
        )


def test_rejected_rows_are_quarantined_unchanged(spark, paths, tmp_path):
    audit_load(read_exports(spark, paths), str(tmp_path / "quarantine"))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert as_multiset(
        quarantine_df.select("source", "outcome", "index", "last_name", "year")
    ) == as_multiset(
        [
            ("raw_directors", "not_female", "1", "Voss", "2001"),
            ("raw_directors", "no_name", "2", None, "2000"),
            ("raw_actors", "no_name", "1", "Ray", "1999"),
            ("raw_actors", "not_female", "2", "Kim", "1999"),
            ("raw_actors", "not_female", "3", "Orr", "1999"),
            ("raw_movies_genres", "no_genre", "2", None, "2000"),
        ]
    )


def test_compaction_deduplicates_and_is_idempotent(spark, warehouse):
    roles_table = warehouse.ensure(ROLES)
    rows = [(1, 2, "Hero\n"), (1, 2, "Hero"), (None, None, "role\n")]
    for batch in (rows, rows[1:], rows[2:]):
        roles_table.append(spark.createDataFrame(batch, ROLES.schema))
    assert as_multiset(compact(roles_table)) == as_multiset(
        [(*row, count) for count, row in enumerate(rows, start=1)]
    )
    assert as_multiset(roles_table.read()) == as_multiset(rows)
    assert (
        roles_table.read().schema == ROLES.schema
        and len(roles_table.read().inputFiles()) == 1
    )
    assert as_multiset(compact(roles_table)) == as_multiset([(*row, 1) for row in rows])


def test_merge_applies_upserts_and_deletes_idempotently(
    spark, paths, warehouse, people_lines, either_size
):
    loads.load_actors(spark, paths.actors, warehouse)
    actors_table = warehouse.table(ACTORS)
    updates_df = people_lines(
        "1,Ann,Old,F,2001",
        "1.0,Ann,New,F,2002",
        "5,Di,Poe,M,2000",
        "8,Gus,Ray,F,",
        "x,No,Id,F,1",
    )
    expected = [
        (None, "Fay Tan", 2001, "F", "kept"),
        (6, "Eve Sun", None, "F", "kept"),
        (1, "Ann New", 2002, "F", "updated"),
        (8, "Gus Ray", None, "F", "inserted"),
    ]
    assert as_multiset(merge_people(actors_table, updates_df)) == as_multiset(expected)
    merge_people(actors_table, updates_df)
    assert as_multiset(actors_table.read()) == as_multiset(
        [row[:-1] for row in expected]
    )


def test_refresh_is_incremental_and_idempotent(spark, paths, warehouse, people_lines):
    exports = read_exports(spark, paths)
    build_female_count(warehouse, exports.directors, exports.actors)
    for path in (paths.directors, paths.actors):
        Path(path).write_text("")
    new_exports = people_lines("20,,,F,2001"), people_lines(
        "21,Al,Ma,F,2000", "22,Bo,Ma,M,1999"
    )
    expected = [(1999, 1, 3, "same"), (2000, 1, 2, "changed"), (2001, 1, 1, "new")]
    assert as_multiset(
        refresh_female_count(warehouse, *new_exports, "tuesday")
    ) == as_multiset(expected)
    refresh_female_count(warehouse, *new_exports, "tuesday")
    assert as_multiset(warehouse.table(FEMALE_COUNT).read()) == as_multiset(
        [row[:-1] for row in expected]
    )


def test_refresh_without_tallies_fails_and_preserves_summary(
    spark, paths, warehouse, people_lines
):
    loads.load_female_count(spark, paths.directors, paths.actors, warehouse)
    with pytest.raises(FileNotFoundError, match="female_tallies"):
        refresh_female_count(warehouse, people_lines(), people_lines(), "tuesday")
    assert as_multiset(warehouse.table(FEMALE_COUNT).read()) == as_multiset(
        SINGLE_LOAD_ROWS["female_count"]
    )


def test_exported_files_are_sorted_and_balanced_despite_duplicates(
    spark, hostile_snapshot, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    export_sorted_people(
        Snapshot(spark, hostile_snapshot).raw_actors, str(tmp_path / "sorted")
    )
    row_numbers_by_file = [
        pq.read_table(path)["row_no"].to_pylist()
        for path in sorted(tmp_path.glob("sorted/*.parquet"))
    ]
    row_numbers = [
        row_no
        for file_row_numbers in row_numbers_by_file
        for row_no in file_row_numbers
    ]
    assert row_numbers == list(range(1, len(row_numbers) + 1))
    assert max(map(len, row_numbers_by_file)) < len(row_numbers) / 4

"""Test helpers for comparing Spark results with DuckDB results and expected rows."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from castledger.sql import with_definitions


def open_snapshot(snapshot_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each dataset in the snapshot."""
    connection = duckdb.connect()
    for dataset in Path(snapshot_dir).glob("*.parquet"):
        pattern = dataset / "*.parquet" if dataset.is_dir() else dataset
        connection.read_parquet(str(pattern)).create_view(dataset.stem)
    return connection


def run_sql(snapshot_dir: str | Path, sql: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the catalogue's SQL definitions."""
    with open_snapshot(snapshot_dir) as connection:
        return connection.sql(with_definitions(sql)).fetchall()


def as_multiset(rows: DataFrame | list[tuple]) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_matches_sql(
    result: DataFrame | pa.Table, snapshot_dir: str | Path, sql: str
) -> int:
    """Assert that column names, types and rows match the SQL result, ignoring row order. Return the row count."""
    with open_snapshot(snapshot_dir) as connection:
        expected = _normalize_types(connection.sql(sql).to_arrow_table())
    actual = _normalize_types(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    return actual.num_rows


def _normalize_types(table: pa.Table) -> pa.Table:
    fields = [
        pa.field(
            f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        )
        for f in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected

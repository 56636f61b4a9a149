"""Tables stored as Parquet directories. Writes go to a hidden staging directory and are committed by atomic rename."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from castledger.schemas import TableSpec
from castledger.sources.locations import Location
from castledger.sources.tables import Table, conform_to_schema

SCHEMA_FILE = "_schema.json"
LAYOUT_FILE = "_layout.txt"


class SchemaMismatchError(ValueError):
    """A table's stored schema or slice layout differs from the one the job declares."""


class ConcurrentWriteError(RuntimeError):
    """Another writer modified a table while it was being rewritten."""


def read_table_spec(location: Location) -> TableSpec:
    """Read the name and schema that the table at ``location`` was created with."""
    schema_file = location / SCHEMA_FILE
    if not schema_file.exists():
        raise FileNotFoundError(f"there is no table at {location.path}")
    return TableSpec(
        location.name, StructType.fromJson(json.loads(schema_file.read_text()))
    )


class VersionedFolder:
    """A directory with a schema file and ``version=N`` subdirectories. Data is only committed by atomic rename."""

    def __init__(self, location: Location, spec: TableSpec) -> None:
        self.location = location
        self.spec = spec

    def create(self) -> None:
        schema_file = self.location / SCHEMA_FILE
        if not schema_file.exists():
            self.version(0).make_folder()
            schema_file.write_text_once(self.spec.schema.json())

    def version(self, number: int) -> Location:
        return self.location / f"version={number}"

    def newest(self) -> int:
        return max(
            map(_parse_partition_value, self.location.glob("version=*")), default=0
        )

    def slice_copies(self) -> dict[int, list[Location]]:
        """Map each slice ID to its directories across versions, oldest first."""
        dirs_by_slice: dict[int, list[Location]] = {}
        for slice_dir in sorted(
            self.location.glob("version=*/slice=*"),
            key=lambda loc: _parse_partition_value(loc.parent),
        ):
            dirs_by_slice.setdefault(_parse_partition_value(slice_dir), []).append(
                slice_dir
            )
        return dirs_by_slice

    def read(self, slice_ids: Collection[int] | None = None) -> DataFrame:
        """Read the latest table version or, for a sliced table, the latest version of each requested slice."""
        input_dirs = [self.version(self.newest())]
        if input_dirs[0].glob("slice=*"):
            dirs_by_slice = self.slice_copies()
            selected_ids = (
                dirs_by_slice.keys()
                if slice_ids is None
                else dirs_by_slice.keys() & slice_ids
            )
            # Fall back to version 0, which is always empty for a sliced table.
            input_dirs = [dirs_by_slice[slice_id][-1] for slice_id in selected_ids] or [
                self.version(0)
            ]
        reader = self.location.spark.read.schema(read_table_spec(self.location).schema)
        return reader.parquet(
            *[input_dir.path for input_dir in input_dirs], recursiveFileLookup=True
        )

    def draft(self) -> AbstractContextManager[Location]:
        """Check that the stored schema matches the declared schema, then start a staged write."""
        stored_schema = read_table_spec(self.location).schema
        if stored_schema.simpleString() != self.spec.schema.simpleString():
            raise SchemaMismatchError(
                f"{self.location.path} holds {stored_schema.simpleString()}, not {self.spec.schema.simpleString()}"
            )
        return self.location.draft()


def _parse_partition_value(folder: Location) -> int:
    return int(folder.name.partition("=")[2])


class FolderTable(Table):
    """A Parquet table laid out as ``version=N/load=ID/``, where the latest version holds the current data.

    An append adds a load to the latest version, and a replace creates a new version. Both commit with a single
    atomic rename, so readers never see a partial write and each load ID is committed at most once.
    """

    def __init__(self, location: Location, spec: TableSpec) -> None:
        super().__init__(location.spark, spec)
        self._folder = VersionedFolder(location, spec)
        self._refreshed: list[Location] = []

    def create(self) -> None:
        self._folder.create()

    def read(self) -> DataFrame:
        return self._folder.read()

    def holds(self, load_id: str) -> bool:
        """Return whether the load was ever committed, even if the table has since been rewritten."""
        if not re.fullmatch(r"[\w.-]+", load_id):
            raise ValueError(
                f"a load id may hold letters, digits, '_', '.' and '-' only, not {load_id!r}"
            )
        return bool(self._folder.location.glob(f"version=*/load={load_id}"))

    def append(self, rows: DataFrame, load_id: str | None = None) -> bool:
        if load_id and self.holds(load_id):
            return False
        with self._folder.draft() as staging_dir:
            conform_to_schema(rows, self.spec).write.parquet(staging_dir.path)
            staging_dir.rename(self._current() / _load_folder(load_id))
        return True

    def replace(self, rows: DataFrame, load_id: str | None = None) -> bool:
        if load_id and self.holds(load_id):
            return False
        self._add_version(rows, load_id)
        return True

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Overwrite the table with ``transform`` applied to its rows, and return the previous rows.

        Pause other writers first. If a concurrent load is committed while the new version is being
        written, the rewrite fails without modifying the table.
        """
        initial_loads = self._loads()
        previous_df = self.read()
        self._add_version(transform(previous_df), expected_loads=initial_loads)
        return previous_df

    def refresh(self, rows: DataFrame) -> None:
        """Overwrite a live summary table, retaining only the last two versions refreshed by this instance."""
        self._refreshed.append(self._add_version(rows))
        if len(self._refreshed) > 2:
            self._refreshed.pop(0).remove()

    def superseded(self) -> list[Location]:
        """List the directories holding superseded data. They are retained until an operator deletes them."""
        stale_slice_dirs = [
            loc
            for slice_dirs in self._folder.slice_copies().values()
            for loc in slice_dirs[:-1]
        ]
        latest_version = self._folder.newest()
        load_dirs = self._folder.location.glob("version=*/load=*")
        return [
            *stale_slice_dirs,
            *[
                loc
                for loc in load_dirs
                if _parse_partition_value(loc.parent) < latest_version
            ],
        ]

    def _add_version(
        self,
        rows: DataFrame,
        load_id: str | None = None,
        expected_loads: set[str] | None = None,
    ) -> Location:
        version_dir = self._folder.version(self._folder.newest() + 1)
        with self._folder.draft() as staging_dir:
            conform_to_schema(rows, self.spec).write.parquet(
                (staging_dir / _load_folder(load_id)).path
            )
            if expected_loads is not None and expected_loads != self._loads():
                raise ConcurrentWriteError(
                    f"{self.spec.name} changed while it was being rewritten"
                )
            staging_dir.rename(version_dir)
        return version_dir

    def _current(self) -> Location:
        return self._folder.version(self._folder.newest())

    def _loads(self) -> set[str]:
        return {load_dir.path for load_dir in self._current().glob("load=*")}


def _load_folder(load_id: str | None) -> str:
    return f"load={load_id or uuid.uuid4().hex}"


def _distinct_values(rows: DataFrame, partition_expr: Column) -> set[int]:
    return {row[0] for row in rows.select(partition_expr).dropna().distinct().collect()}


class PeriodTable:
    """An append-only Parquet table laid out as ``version=N/period=K/load=ID/``, for a single job's lookback reads.

    Reads prune by period, so other partitions are neither listed nor opened. A load is committed one partition at a
    time, and a retry adds only the missing partitions. Rows with a null period are dropped.
    """

    def __init__(self, location: Location, spec: TableSpec, period_of: Column) -> None:
        self.spec = spec
        self._period_of = period_of
        self._folder = VersionedFolder(location, spec)

    def create(self) -> None:
        self._folder.create()

    def periods_of(self, rows: DataFrame) -> set[int]:
        return _distinct_values(rows, self._period_of)

    def read(self, periods: Collection[int], margin: int = 0) -> DataFrame:
        """Read the given periods, plus ``margin`` periods before and after each."""
        selected_periods = {
            period + offset
            for period in periods
            for offset in range(-margin, margin + 1)
        }
        version_dir = self._folder.version(self._folder.newest())
        # Compaction leaves a single load directory outside the period partitions.
        input_dirs = version_dir.glob(
            "{"
            + ",".join(["load=*", *(f"period={period}" for period in selected_periods)])
            + "}"
        )
        reader = self._folder.location.spark.read.schema(self.spec.schema)
        stored_df = reader.parquet(
            *[input_dir.path for input_dir in input_dirs], recursiveFileLookup=True
        )
        return stored_df.filter(self._period_of.isin(selected_periods))

    def append(self, rows: DataFrame, load_id: str) -> set[int]:
        """Append the rows and return their periods."""
        version_dir = self._folder.version(self._folder.newest())
        load_dir_name = _load_folder(load_id)
        output_df = (
            conform_to_schema(rows, self.spec)
            .withColumn("period", self._period_of)
            .dropna(subset="period")
        )
        with self._folder.draft() as staging_dir:
            output_df.hint("rebalance", "period").write.parquet(
                staging_dir.path, partitionBy="period"
            )
            partition_dirs = staging_dir.glob("period=*")
            for partition_dir in partition_dirs:
                if not self._folder.location.glob(
                    f"version=*/{partition_dir.name}/{load_dir_name}"
                ):
                    (version_dir / partition_dir.name).make_folder()
                    partition_dir.rename(
                        version_dir / partition_dir.name / load_dir_name
                    )
            staging_dir.remove()
        return set(map(_parse_partition_value, partition_dirs))


class SlicedTable:
    """A copy-on-write Parquet table laid out as ``version=N/slice=K/``. Reads use each slice's latest version.

    A slice is a key-range partition. ``slice_of`` maps each row to a slice and must have bounded cardinality.
    An upsert reads and rewrites only the affected slices, and commits them together with one atomic rename.
    """

    def __init__(self, location: Location, spec: TableSpec, slice_of: Column) -> None:
        self.spec = spec
        self.slice_of = slice_of
        self._folder = VersionedFolder(location, spec)
        self._own_versions: set[int] = set()

    def create(self, layout: str = "") -> None:
        """Create the table if it does not exist. Raise if it was partitioned with a different ``layout``."""
        self._folder.create()
        layout_file = self._folder.location / LAYOUT_FILE
        if layout and not self._folder.newest():
            layout_file.write_text_once(layout)
        if layout != (layout_file.read_text() if layout_file.exists() else ""):
            raise SchemaMismatchError(
                f"{self._folder.location.path} isn't stored with {layout}"
            )

    def read(self, slice_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given slices, or all slices by default."""
        stored_df = self._folder.read(slice_ids)
        # Spark does not treat an empty directory as an empty relation, and would scan and shuffle a join's other side.
        return stored_df if stored_df.inputFiles() else stored_df.limit(0)

    def slices_of(self, rows: DataFrame) -> set[int]:
        return _distinct_values(rows, self.slice_of)

    def upsert(
        self, updates_df: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> set[int]:
        """Rewrite the affected slices with ``merge(existing_df, updates_df)`` and return their IDs.

        ``updates_df`` is evaluated twice, so the caller should persist it. ``merge`` must not leave a slice empty.
        """
        affected_slices = self.slices_of(updates_df)
        if not affected_slices:
            return affected_slices
        next_version = self._folder.newest() + 1
        merged_df = conform_to_schema(
            merge(self.read(affected_slices), conform_to_schema(updates_df, self.spec)),
            self.spec,
        )
        merged_df = merged_df.withColumn("slice", self.slice_of)
        if len(affected_slices) > 1:
            # Rebalance to avoid every task writing a small file to every slice.
            merged_df = merged_df.hint("rebalance", "slice")
        with self._folder.draft() as staging_dir:
            merged_df.write.parquet(staging_dir.path, partitionBy="slice")
            staging_dir.rename(self._folder.version(next_version))
        self._own_versions.add(next_version)
        self._remove_own_stale_copies()
        return affected_slices

    def _remove_own_stale_copies(self) -> None:
        """Delete old slice versions written by this instance. Keep the latest two, which readers may still be using."""
        for slice_dirs in self._folder.slice_copies().values():
            for slice_dir in slice_dirs[:-2]:
                version_dir = slice_dir.parent
                if _parse_partition_value(version_dir) in self._own_versions:
                    slice_dir.remove()
                    if not version_dir.glob("slice=*"):
                        version_dir.remove()
                        self._own_versions.remove(_parse_partition_value(version_dir))

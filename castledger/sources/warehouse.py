"""Warehouse backends that jobs use to look up and create tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import Column, SparkSession

from castledger.schemas import WAREHOUSE_TABLES, TableSpec
from castledger.sources.folder_tables import (
    FolderTable,
    PeriodTable,
    SlicedTable,
    read_table_spec,
)
from castledger.sources.locations import Location, scratch_folder
from castledger.sources.tables import CatalogTable, ConnectorTable, Table

TableKind = TypeVar("TableKind", bound=Table)


class Warehouse(ABC, Generic[TableKind]):
    """A collection of tables that share a storage backend."""

    # Whether tables track committed load IDs to make writes idempotent.
    records_loads = False

    @abstractmethod
    def table(self, spec: TableSpec) -> TableKind:
        """Return a handle to the table, whether or not it exists."""

    def ensure(self, spec: TableSpec) -> TableKind:
        """Return the table, creating it if it does not exist."""
        table = self.table(spec)
        table.create()
        return table

    def ensure_all(
        self, specs: Iterable[TableSpec] = WAREHOUSE_TABLES
    ) -> list[TableKind]:
        """Create any missing tables. Safe to rerun on a populated warehouse."""
        return [self.ensure(spec) for spec in specs]


@dataclass(frozen=True)
class FolderWarehouse(Warehouse[FolderTable]):
    """A warehouse with one Parquet directory per table. Requires atomic directory renames, as on HDFS."""

    spark: SparkSession
    root: str

    records_loads = True

    @classmethod
    def scratch(cls, spark: SparkSession) -> FolderWarehouse:
        """Return a new, empty warehouse under the shared checkpoint directory."""
        return cls(spark, scratch_folder(spark, "warehouse").path)

    def table(self, spec: TableSpec) -> FolderTable:
        return FolderTable(self._location(spec.name), spec)

    def open(self, name: str) -> FolderTable:
        """Open an existing table using its stored schema."""
        return self.table(read_table_spec(self._location(name)))

    def ensure_sliced(
        self, spec: TableSpec, slice_of: Column, layout: str = ""
    ) -> SlicedTable:
        """Get or create a sliced table for upserts. ``layout`` records any settings that ``slice_of`` depends on."""
        table = SlicedTable(self._location(spec.name), spec, slice_of)
        table.create(layout)
        return table

    def ensure_periods(self, spec: TableSpec, period_of: Column) -> PeriodTable:
        """Get or create an append-only table, partitioned for reading a few periods at a time."""
        table = PeriodTable(self._location(spec.name), spec, period_of)
        table.create()
        return table

    def _location(self, name: str) -> Location:
        return Location(self.spark, self.root) / name


@dataclass(frozen=True)
class CatalogWarehouse(Warehouse[CatalogTable]):
    """A warehouse backed by an existing database in the session catalog."""

    spark: SparkSession
    database: str
    provider: str = "parquet"

    def table(self, spec: TableSpec) -> CatalogTable:
        return CatalogTable(self.spark, spec, self.database, self.provider)


@dataclass(frozen=True)
class ConnectorWarehouse(Warehouse[ConnectorTable]):
    """An external warehouse. In the connector's ``options``, ``{table}`` is a placeholder for the table name.

    For BigQuery: ``source="bigquery"``, ``options={"table": "films.{table}", "temporaryGcsBucket": ...}``.
    """

    spark: SparkSession
    source: str
    options: Mapping[str, str]

    def __post_init__(self) -> None:
        if not any("{table}" in value for value in self.options.values()):
            raise ValueError(
                "one connector option must hold {table}, or all tables would share a target"
            )

    def table(self, spec: TableSpec) -> ConnectorTable:
        options = {
            key: value.replace("{table}", spec.name)
            for key, value in self.options.items()
        }
        return ConnectorTable(self.spark, spec, self.source, options)

"""The table interface used by jobs, with catalog-backed and connector-backed implementations."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from castledger.schemas import TableSpec


def conform_to_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Match the table schema: reorder columns, widen numeric types, drop extra columns and null-fill missing ones."""
    return rows.to(spec.schema)


class Table(ABC):
    """A target table for loads. ``load_id`` identifies a write so that retries can be detected."""

    def __init__(self, spark: SparkSession, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec

    @abstractmethod
    def create(self) -> None:
        """Create the table if it does not exist. An existing table is left unchanged."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table using its stored schema."""

    @abstractmethod
    def append(self, rows: DataFrame, load_id: str | None = None) -> bool:
        """Append the rows. Return False if the write was skipped because the load was already committed."""

    @abstractmethod
    def replace(self, rows: DataFrame, load_id: str | None = None) -> bool:
        """Overwrite the table. Return False if the write was skipped because the load was already committed."""


class CatalogTable(Table):
    """A table in the session catalog. Load IDs are not tracked, so a retried load is written again."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, database: str, provider: str
    ) -> None:
        super().__init__(spark, spec)
        self._name = f"{database}.{spec.name}"
        self._provider = provider

    def create(self) -> None:
        schema_ddl = self.spec.schema.toDDL()
        statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema_ddl}) USING {self._provider}"
        self.spark.sql(statement, args={"name": self._name})

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self._name)
        return self.spark.table(self._name)

    def append(self, rows: DataFrame, load_id: str | None = None) -> bool:
        self._in_stored_order(rows).write.insertInto(self._name)
        return True

    def replace(self, rows: DataFrame, load_id: str | None = None) -> bool:
        self._in_stored_order(rows).write.insertInto(self._name, overwrite=True)
        return True

    def _in_stored_order(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(rows, self.spec).select(
            *self.spark.table(self._name).columns
        )


class ConnectorTable(Table):
    """A table accessed through a Spark connector. Load IDs are not tracked, so a retried load is written again."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        source: str,
        options: Mapping[str, str],
    ) -> None:
        super().__init__(spark, spec)
        self._source = source
        self._options = options

    def create(self) -> None:
        self._write(self.spark.range(0).select(), "ignore")

    def read(self) -> DataFrame:
        return self.spark.read.load(format=self._source, **self._options)

    def append(self, rows: DataFrame, load_id: str | None = None) -> bool:
        self._write(rows, "append")
        return True

    def replace(self, rows: DataFrame, load_id: str | None = None) -> bool:
        self._write(rows, "overwrite")
        return True

    def _write(self, rows: DataFrame, mode: str) -> None:
        conform_to_schema(rows, self.spec).write.save(
            format=self._source, mode=mode, **self._options
        )

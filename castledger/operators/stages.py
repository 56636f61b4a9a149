"""Materialization of intermediate results, so that they are computed once and survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps
from typing import Any, ParamSpec

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from castledger.sources.locations import Location, scratch_folder

Arguments = ParamSpec("Arguments")

# Locations of the stages written in this thread's innermost ``stage_scope``, if one is active.
_scope: ContextVar[list[Location]] = ContextVar("stage_scope")


@dataclass(frozen=True)
class Stage:
    """An intermediate result in the shared checkpoint folder, with the metrics observed while writing it."""

    rows: DataFrame
    count: int
    measures: Mapping[str, Any]
    _folder: Location

    def discard(self) -> None:
        """Delete the stage's files. Call this only when no DataFrame still in use depends on ``rows``."""
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and return a DataFrame that reads them back.

    Like ``checkpoint()``, this truncates the lineage. It also gives Spark accurate size statistics for join
    planning and enables column pruning downstream.
    """
    return _through(rows, scratch_folder(rows.sparkSession, "stage"))


def stage(rows: DataFrame, **measures: Column) -> Stage:
    """Materialize the rows, computing the row count and the aggregate ``measures`` in the same pass."""
    folder = scratch_folder(rows.sparkSession, "stage")
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    materialized = _through(
        rows.observe(observation, F.count("*").alias("_count"), *metric_exprs), folder
    )
    metrics = dict(observation.get)
    return Stage(materialized, metrics.pop("_count"), metrics, folder)


def _through(rows: DataFrame, folder: Location) -> DataFrame:
    _scope.get([]).append(folder)
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def staged(rows: DataFrame, **measures: Column) -> Iterator[Stage]:
    """Yield a temporary ``Stage`` and discard it on exit."""
    result = stage(rows, **measures)
    try:
        yield result
    finally:
        result.discard()


@contextmanager
def stage_scope() -> Iterator[list[Location]]:
    """Discard all stages written within the context on exit, except those removed from the yielded list."""
    stage_folders: list[Location] = []
    token = _scope.set(stage_folders)
    try:
        yield stage_folders
    finally:
        _scope.reset(token)
        for folder in stage_folders:
            folder.remove()


def frees_stages(
    function: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to discard any of its stages that its result doesn't read, or all of them if it raises."""

    @wraps(function)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        outer_scope = _scope.get([])
        with stage_scope() as stage_folders:
            result = function(*args, **kwargs)
            input_folder_names = (
                {file.rsplit("/", 2)[-2] for file in result.inputFiles()}
                if stage_folders
                else set()
            )
            outer_scope.extend(
                folder for folder in stage_folders if folder.name in input_folder_names
            )
            stage_folders[:] = [
                folder
                for folder in stage_folders
                if folder.name not in input_folder_names
            ]
        return result

    return wrapper


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows and unpersist them on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def sized(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the rows to get accurate size statistics for join planning. Most streaming sources report none."""
    with persisted(rows):
        rows.count()
        yield rows

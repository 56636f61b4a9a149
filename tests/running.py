"""Helpers for running the code under test."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from typing import Any

import pytest
from pyspark.sql import DataFrame, SparkSession

from castledger.operators import (
    blocks,
    components,
    distances,
    joins,
    ordering,
    partners,
    similar_groups,
)
from castledger.queries import QUERIES
from castledger.streaming import films

MAX_CONCURRENT_QUERIES = 6


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def large_input_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths on a few hundred rows by disabling auto-broadcast and lowering size thresholds."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    with settings(spark, overrides), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_PART", 10)
        patch.setattr(joins, "TILE_SIDE", 5)
        patch.setattr(joins, "MAX_HOT_KEYS", 7)
        patch.setattr(ordering, "NUMBERS_PER_TASK", 4)
        patch.setattr(partners, "CROWD_SIZE", 3)
        patch.setattr(similar_groups, "SHARD_SIZE", 4)
        patch.setattr(components, "EDGES_PER_CHUNK", 100)
        patch.setattr(blocks, "LINKS_PER_BLOCK", 300)
        patch.setattr(blocks, "HUB_SHARE", 0.1)
        patch.setattr(distances, "LEVELS_BEFORE_SPLITTING", 3)
        patch.setattr(distances, "MAX_LINKS_PER_TASK", 12)
        patch.setattr(films, "FILMS_PER_SLICE", 16)
        yield


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and count the shuffle records written, excluding shuffles that populate a cache."""

    def sum_shuffle_records(plan: Any) -> int:
        node_type = plan.getClass().getSimpleName()
        children = plan.children()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(plan.plan())
        records_written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@dataclass(frozen=True)
class QueryResults:
    """Query results for one snapshot, keyed by query name. Accessing a failed query re-raises its exception."""

    folder: str
    _outcomes: Mapping[str, Future]

    def __getitem__(self, name: str) -> Any:
        return self._outcomes[name].result()


def run_queries(
    request: pytest.FixtureRequest,
    query_names: Iterable[str],
    action: Callable[[DataFrame], Any] = lambda df: df.collect(),
) -> QueryResults:
    """Run queries concurrently, since tiny jobs leave most cores idle.

    ``request.param`` is the name of a snapshot fixture. Precede it with ``large`` to force large-input code paths.
    """
    spark = request.getfixturevalue("spark")
    *large_flag, snapshot_fixture = request.param.split()
    snapshot_dir = request.getfixturevalue(snapshot_fixture)

    def run_query(name: str) -> Any:
        return action(QUERIES[name](spark, snapshot_dir))

    with large_input_paths(spark) if large_flag else nullcontext(), ThreadPoolExecutor(
        MAX_CONCURRENT_QUERIES
    ) as pool:
        return QueryResults(
            snapshot_dir, {name: pool.submit(run_query, name) for name in query_names}
        )

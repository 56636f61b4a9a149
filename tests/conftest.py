"""Shared fixtures for all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from castledger.operators import stages
from castledger.sources import locations
from castledger.sources.topics import FolderBroker
from castledger.sources.warehouse import FolderWarehouse
from castledger.streaming.runner import StreamSettings
from tests import samples
from tests.running import large_input_paths, settings, count_shuffled_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs, so compilation and allocation overhead dominate the run time.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        # Use an unusual UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = SparkSession.builder.master("local[*]").config(map=options).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_snapshot(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_snapshot(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def full_snapshot(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def hostile_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_snapshot(
        tmp_path_factory.mktemp("hostile"), **samples.generate_adversarial_rows()
    )


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(settings(spark, {key: value}))


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def either_ansi_mode(request: pytest.FixtureRequest, configure: Callable) -> None:
    configure("spark.sql.ansi.enabled", request.param)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with large_input_paths(spark):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def stage_shuffles(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record ``count_shuffled_rows`` for each stage that the test writes."""
    counts, original_write = [], stages._through

    def count_and_write(df: DataFrame, folder: locations.Location) -> DataFrame:
        counts.append(count_shuffled_rows(df))
        return original_write(df, folder)

    monkeypatch.setattr(stages, "_through", count_and_write)
    return counts


@pytest.fixture
def scratch_root(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> locations.Location:
    """Isolate a test's scratch data in a subfolder, since other sessions may share the checkpoint folder."""
    root = locations.scratch_folder(spark, "test")
    monkeypatch.setattr(locations, "checkpoint_root", lambda _: root)
    return root


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> FolderWarehouse:
    return FolderWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def broker(spark: SparkSession, tmp_path: Path) -> FolderBroker:
    """Return a broker with empty topics that reads one file per micro-batch."""
    return FolderBroker(spark, str(tmp_path / "topics"), files_per_batch=1)


@pytest.fixture
def catch_up(tmp_path: Path) -> StreamSettings:
    return StreamSettings(str(tmp_path / "checkpoints"), until_caught_up=True)

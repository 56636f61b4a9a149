"""Helpers for starting, awaiting and gracefully stopping streaming queries."""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from castledger.session import ROCKSDB_STATE_SETTINGS
from castledger.sources.locations import Location, scratch_folder
from castledger.sources.tables import Table

log = logging.getLogger(__name__)

DEFAULT_INTERVAL = "15 seconds"
POLL_SECONDS = 0.05
# Shorter than Spark's gap between consecutive micro-batches.
STOP_POLL_SECONDS = 0.002

_STREAM_START_LOCK = threading.Lock()

# Called with a micro-batch and its load id. A replayed micro-batch has the same load id.
BatchHandler = Callable[[DataFrame, str], None]
StopCondition = Callable[[StreamingQuery], bool]


class StreamStoppedError(RuntimeError):
    """Raised when a micro-batch starts after a stop request. The batch is processed on the next run."""


class _StoppableBatchHandler:
    """Tracks the id of the last admitted micro-batch and rejects new batches once closed."""

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._is_open = True
        self._last: int | None = None

    def admit(self, batch_id: int) -> None:
        with self._lock:
            if not self._is_open:
                raise StreamStoppedError(
                    f"micro-batch {batch_id} is left for the next run"
                )
            self._last = batch_id

    def close(self) -> int | None:
        with self._lock:
            self._is_open = False
            return self._last


_STREAM_HANDLERS: WeakKeyDictionary[StreamingQuery, _StoppableBatchHandler] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings. Each streaming job uses its own subdirectory of ``checkpoints``.

    A job triggers a micro-batch every ``interval`` until it is stopped. With ``until_caught_up`` it uses the
    ``availableNow`` trigger, which processes all available data and then terminates.
    """

    checkpoints: str
    interval: str = DEFAULT_INTERVAL
    until_caught_up: bool = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> StreamSettings:
        """Return settings for a replay, which starts from an empty checkpoint and terminates once caught up."""
        return cls(scratch_folder(spark, "checkpoints").path, until_caught_up=True)


def build_stream_writer(
    rows: DataFrame, settings: StreamSettings, job: str
) -> DataStreamWriter:
    """Return a writer with the job's query name, checkpoint location and trigger. The caller sets the sink."""
    trigger = (
        {"availableNow": True}
        if settings.until_caught_up
        else {"processingTime": settings.interval}
    )
    return (
        rows.writeStream.queryName(_stream_id(rows, settings, job))
        .option("checkpointLocation", f"{settings.checkpoints}/{job}")
        .trigger(**trigger)
    )


def start_batches(
    rows: DataFrame,
    settings: StreamSettings,
    job: str,
    handler: BatchHandler,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``handler``.

    Spark writes one state file per shuffle partition in every micro-batch. Set ``state_partitions`` for
    queries with small state, so they don't inherit the thousands of partitions configured on a large cluster.
    Otherwise state is stored on disk in RocksDB, unless the session configures its own state store.
    """
    spark = rows.sparkSession
    stream_id = _stream_id(rows, settings, job)
    stop_guard = _StoppableBatchHandler()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stop_guard.admit(batch_id)
        handler(batch_df, f"{stream_id}-{batch_id}")

    writer = (
        build_stream_writer(rows, settings, job)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
    )
    with _STREAM_START_LOCK, _override_session_settings(
        spark, _state_settings(spark, state_partitions)
    ):
        stream = writer.start()
    _STREAM_HANDLERS[stream] = stop_guard
    return stream


def _state_settings(
    spark: SparkSession, num_partitions: int | None
) -> dict[str, object]:
    if num_partitions:
        return {"spark.sql.shuffle.partitions": num_partitions}
    return {
        key: value
        for key, value in ROCKSDB_STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def _override_session_settings(
    spark: SparkSession, changes: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override the session config for one query, which copies the config when it starts."""
    with ExitStack() as stack:
        for key, value in changes.items():
            if (previous_value := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield


def make_append_handler(table: Table) -> BatchHandler:
    """A handler that appends each micro-batch to the table: exactly once, if it records load ids."""

    def append_batch(batch_df: DataFrame, load_id: str) -> None:
        if not table.append(batch_df, load_id):
            log.info("%s already holds micro-batch %s", table.spec.name, load_id)
            # Force evaluation: Spark only commits state once the micro-batch has been fully computed.
            batch_df.write.save(format="noop", mode="append")

    return append_batch


def _stream_id(rows: DataFrame, settings: StreamSettings, job: str) -> str:
    """Get or create a stream id tied to the checkpoint, since a new checkpoint restarts batch ids at 0."""
    id_file = Location(rows.sparkSession, settings.checkpoints) / job / "stream-id"
    id_file.write_text_once(f"{job}-{uuid.uuid4().hex}")
    return id_file.read_text()


@contextmanager
def running(streams: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Yield the streams and stop them on exit, even if the block raises.

    If ``streams`` is a generator that starts them and one fails to start, those already started are stopped.
    """
    started = []
    try:
        for stream in streams:
            started.append(stream)
        yield started
    finally:
        stop_streams(started)


def stop_streams(streams: Sequence[StreamingQuery]) -> None:
    """Gracefully stop each stream as soon as its in-flight micro-batch has been written and committed."""
    pending = {
        stream: _STREAM_HANDLERS.pop(stream, _StoppableBatchHandler()).close()
        for stream in streams
    }
    with ExitStack() as stack:
        for stream in streams:
            stack.callback(stream.stop)
        while pending:
            for stream, batch_id in list(pending.items()):
                if (
                    batch_id is None
                    or not stream.isActive
                    or _is_batch_committed(stream, batch_id)
                ):
                    stream.stop()
                    del pending[stream]
            time.sleep(STOP_POLL_SECONDS)


def _is_batch_committed(stream: StreamingQuery, batch_id: int) -> bool:
    """Return whether the batch is committed. Checks ``addBatch`` because idle streams report their next batch id."""
    progress = stream.lastProgress
    return progress is not None and (
        progress.batchId,
        "addBatch" in progress.durationMs,
    ) >= (batch_id, True)


def await_streams(
    streams: Sequence[StreamingQuery], until: StopCondition | None = None
) -> None:
    """Block until all streams have terminated or all satisfy ``until``. The first failure is raised immediately."""
    while True:
        terminated = [stream for stream in streams if not stream.isActive]
        for stream in terminated:
            stream.awaitTermination()
        if len(terminated) == len(streams) or (until and all(map(until, streams))):
            return
        time.sleep(POLL_SECONDS)


def run_streams(
    streams: Iterable[StreamingQuery], until: StopCondition | None = None
) -> None:
    """Run streams concurrently until all terminate, one fails, all satisfy ``until`` or the caller is interrupted.

    All streams are stopped on exit.
    """
    with running(streams) as started:
        await_streams(started, until)


def is_idle(stream: StreamingQuery) -> bool:
    """Return whether a stream with a processing-time trigger has polled its source and found no new data."""
    return stream.lastProgress is not None and not stream.status["isDataAvailable"]

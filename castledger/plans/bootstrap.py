"""Bootstrap the entire warehouse in a single run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from castledger.plans.inventory import compute_control_totals
from castledger.plans.loads import check_load_id, iter_table_writes
from castledger.schemas import TOPICS
from castledger.sources.exports import ExportPaths, compute_load_id, read_exports
from castledger.sources.topics import Broker
from castledger.sources.warehouse import Warehouse
from castledger.streaming.ingest import start_ingest
from castledger.streaming.runner import StreamSettings, run_streams, running


def load_warehouse(
    spark: SparkSession,
    paths: ExportPaths,
    broker: Broker,
    warehouse: Warehouse,
    checkpoint_dir: str,
    load_id: str | None = None,
) -> DataFrame:
    """Create the seven tables, load the exports, ingest the topic backlogs and return the control totals.

    The batch load and the three streams run concurrently. If any of them fails, all streams stop and the batch load
    starts no further table writes. On a folder-based warehouse, reruns are idempotent and complete any remaining
    work. Without a ``load_id``, exports are treated as new when a file's path, size or modification time has changed.
    """
    check_load_id(warehouse, load_id)
    exports = read_exports(spark, paths)
    warehouse.ensure_all()
    settings = StreamSettings(checkpoint_dir, until_caught_up=True)
    pending_streams = (
        start_ingest(broker, warehouse, settings, topic) for topic in TOPICS
    )
    with ThreadPoolExecutor(1) as pool, running(pending_streams) as streams:
        monitor_future = pool.submit(run_streams, streams)
        if warehouse.records_loads:
            load_id = load_id or compute_load_id(spark, paths)
        for _ in iter_table_writes(exports, warehouse, load_id=load_id):
            if any(stream.exception() for stream in streams):
                break
        monitor_future.result()
    return compute_control_totals(warehouse)

"""Order-dependent operators for sequences that are too large for a single task.

A window function shuffles all rows of a key to one task. These operators split the sort order into range
blocks, process each block independently, and propagate one summary per block across block boundaries.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from castledger.operators.joins import join_lookup, get_shuffle_partitions
from castledger.sources.locations import checkpoint_root

BLOCKS_PER_PARTITION = 4
MAX_BLOCKS = 20_000
NUMBERS_PER_TASK = 10_000

# ``monotonically_increasing_id`` stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def add_global_row_number(rows: DataFrame, *order_by: str | Column) -> DataFrame:
    """Sort globally and add a 1-based ``row_no``. Output partitions are sorted and don't overlap.

    Rows that tie on ``order_by`` land in the same partition, so end it with a tie-breaker column.
    """
    checkpoint_root(rows.sparkSession)
    # Range boundaries are sampled, so checkpoint to ensure that both passes see the same partitioning.
    sorted_df = rows.orderBy(*order_by).checkpoint()
    row_counts = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    partition_ids = range(max(row_counts, default=0))
    offsets = list(
        accumulate(
            (row_counts.get(partition_id, 0) for partition_id in partition_ids),
            initial=1,
        )
    )
    row_index = F.monotonically_increasing_id().bitwiseAND(2**_ROW_INDEX_BITS - 1)
    return sorted_df.withColumn(
        "row_no", F.get(F.lit(offsets), F.spark_partition_id()) + row_index
    )


def rank_within_key(rows: DataFrame, key: str, *order_by: str | Column) -> DataFrame:
    """Add ``rank``, the 1-based row number within each key. Scales to heavily skewed keys."""
    numbered = add_global_row_number(rows, key, *order_by)
    key_offsets = numbered.groupBy(key).agg(F.min("row_no").alias("_start"))
    ranked = join_lookup(numbered, key_offsets, key).withColumn(
        "rank", F.col("row_no") - F.col("_start") + 1
    )
    return ranked.drop("row_no", "_start")


def explode_range(rows: DataFrame, limit_col: str, name: str) -> DataFrame:
    """Repeat each row with ``name`` from 1 to its positive ``limit_col``, splitting long ranges across tasks."""
    chunk_starts = F.sequence(F.lit(1), F.col(limit_col), F.lit(NUMBERS_PER_TASK))
    chunks = rows.withColumn(name, F.explode(chunk_starts))
    chunk_end = F.least(F.col(name) + NUMBERS_PER_TASK - 1, F.col(limit_col))
    repartitioned = chunks.repartition(get_shuffle_partitions(rows), *chunks.columns)
    return repartitioned.withColumn(name, F.explode(F.sequence(F.col(name), chunk_end)))


def with_range_blocks(
    rows: DataFrame, order_col: str, positions: DataFrame | None = None
) -> DataFrame:
    """Add ``_block``, which buckets rows into ascending, similarly sized ranges of the numeric ``order_col``.

    Boundaries are approximate quantiles of ``order_col``. Pass ``positions`` to compute them from a
    DataFrame that is cheaper to scan.
    """
    num_blocks = min(BLOCKS_PER_PARTITION * get_shuffle_partitions(rows), MAX_BLOCKS)
    probabilities = [block / num_blocks for block in range(1, num_blocks)]
    source = rows if positions is None else positions
    boundaries = sorted(
        set(source.approxQuantile(order_col, probabilities, 0.5 / num_blocks))
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=order_col,
        outputCol="_block",
    )
    return bucketizer.transform(rows).withColumn(
        "_block", F.coalesce(F.col("_block").cast("int"), F.lit(0))
    )


def with_preceding_max(
    rows: DataFrame, key: str, order_col: str, value: str
) -> DataFrame:
    """Add ``earlier_max``: the maximum ``value`` over the key's preceding rows by ``order_col``, or null if none."""
    blocked_df = with_range_blocks(rows, order_col)
    preceding_block_max = (
        blocked_df.groupBy(key, "_block")
        .agg(F.max(value).alias(value))
        .select(
            key, "_block", F.max(value).over(_before([key], "_block")).alias("_carried")
        )
    )
    return (
        blocked_df.withColumn(
            "earlier_max", F.max(value).over(_before([key, "_block"], order_col))
        )
        .join(preceding_block_max, [key, "_block"])
        .withColumn("earlier_max", F.greatest("earlier_max", "_carried"))
        .drop("_block", "_carried")
    )


def collapse_runs(
    blocked_df: DataFrame, key: str, order_col: str, value: str
) -> DataFrame:
    """Run-length encode each key's consecutive rows with the same non-null ``value``.

    ``blocked_df`` must come from ``with_range_blocks``. Returns one row per run with the key, a 1-based ``run_no``,
    the value, the ``start`` position, ``next_start`` (null for the last run) and the ``length`` in rows.
    """
    pieces = _runs_within_blocks(blocked_df, key, order_col, value)
    block_window = Window.partitionBy(key, "_block").orderBy("start")
    run_start = F.struct(
        "start", (F.col("rows_before") + F.col("place")).alias("place")
    )
    return (
        pieces.join(_block_boundaries(pieces, key, value), [key, "_block"])
        .filter(F.col("piece") > F.col("continued"))
        .withColumn("head", run_start)
        .withColumn(
            "next_head", F.coalesce(F.lead("head").over(block_window), "next_head")
        )
        .select(
            key,
            (F.col("runs_before") + F.col("piece") - F.col("continued")).alias(
                "run_no"
            ),
            value,
            "start",
            F.col("next_head.start").alias("next_start"),
            (
                F.coalesce("next_head.place", F.col("key_rows") + 1)
                - F.col("head.place")
            ).alias("length"),
        )
    )


def _runs_within_blocks(
    blocked_df: DataFrame, key: str, order_col: str, value: str
) -> DataFrame:
    """Return one row per block-local run, with its number (``piece``), ``start`` and first row number (``place``)."""
    block_window = Window.partitionBy(key, "_block")
    ordered_window = block_window.orderBy(order_col)
    return (
        blocked_df.select(
            key,
            "_block",
            order_col,
            value,
            F.row_number().over(ordered_window).alias("place"),
            F.count("*").over(block_window).alias("block_rows"),
            F.lag(value).over(ordered_window).alias("previous"),
        )
        .filter(~F.col(value).eqNullSafe(F.col("previous")))
        .withColumn("piece", F.row_number().over(ordered_window))
        .withColumnRenamed(order_col, "start")
        .drop("previous")
    )


def _block_boundaries(pieces: DataFrame, key: str, value: str) -> DataFrame:
    """Compute the offsets and boundary metadata needed to merge each key's runs across blocks.

    ``continued`` is 1 if the block's first run continues the previous block's last run, and
    ``next_head`` is the start of the first new run in any later block.
    """
    run_start = F.struct("start", "place")
    block_summaries = pieces.groupBy(key, "_block").agg(
        F.min_by(value, "piece").alias("first_value"),
        F.max_by(value, "piece").alias("last_value"),
        F.min(run_start).alias("first_head"),
        F.min(F.when(F.col("piece") > 1, run_start)).alias("second_head"),
        F.count("*").alias("pieces"),
        F.max("block_rows").alias("block_rows"),
    )
    preceding_window = _before([key], "_block")
    previous_value = F.lag("last_value").over(Window.partitionBy(key).orderBy("_block"))
    new_run_start = F.when(F.col("continued") == 1, F.col("second_head")).otherwise(
        F.col("first_head")
    )
    new_run_start = new_run_start.withField(
        "place", new_run_start["place"] + F.col("rows_before")
    )
    return block_summaries.withColumns(
        {
            "continued": F.col("first_value").eqNullSafe(previous_value).cast("int"),
            "rows_before": F.coalesce(
                F.sum("block_rows").over(preceding_window), F.lit(0)
            ),
        }
    ).select(
        key,
        "_block",
        "continued",
        "rows_before",
        F.coalesce(
            F.sum(F.col("pieces") - F.col("continued")).over(preceding_window), F.lit(0)
        ).alias("runs_before"),
        F.min(new_run_start).over(_before([key], F.desc("_block"))).alias("next_head"),
        F.sum("block_rows").over(Window.partitionBy(key)).alias("key_rows"),
    )


def _before(keys: list[str], order_by: str | Column) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

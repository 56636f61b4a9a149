"""Skew-tolerant joins that spread hot keys across tasks and return the same rows as a plain join.

Adaptive query execution (AQE) splits a skewed partition only when both sides come directly from a shuffle. Most
lookups here are aggregates, which rules that out, so hot keys are detected and salted explicitly. A row's
salt is a hash of its content, so it is deterministic across task retries. Exact duplicate rows
share a salt: aggregate them into counts first, or distinguish them with ``with_scan_position``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import mul, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castledger.operators.rows import (
    with_pushdown_barrier,
    with_literal_columns,
    union_by_name,
)
from castledger.operators.stages import persisted, stage

# Maximum number of keys to salt, which bounds the broadcast hot key list. Any other key accounts for less
# than a ten-thousandth of the work and is joined unsalted.
MAX_HOT_KEYS = 10_000
# Maximum number of splits per key, which bounds replication of the other side.
MAX_KEY_SPLITS = 4096
# Approximate split sizes for a hot key: rows per split in a lookup join, and rows per side of a
# square tile in a many-to-many join.
ROWS_PER_PART = 20_000
TILE_SIDE = 1000
# Sampling this many rows per split estimates its size to within about 10%.
SAMPLES_PER_PARTITION = 100
# Salts are hash-partitioned, so using only a few would often cause collisions. Many small buckets balance the load.
SALTS_PER_PARTITION = 16


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate from the input files is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot_among: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup with few rows per key.

    A small lookup is broadcast. If ``rows`` is small, such as a micro-batch, a broadcast semi-join filters the large
    lookup first to avoid shuffling all of it. Otherwise each hot key is salted and its lookup rows
    are replicated for every salt. ``how`` is inner, left, left_semi or left_anti.

    Hot key detection scans ``rows``. If only a subset can contain hot keys, pass that subset as ``hot_among``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    if fits_broadcast(rows):
        return rows.join(
            lookup.join(F.broadcast(rows.select(*keys).distinct()), keys, "left_semi"),
            keys,
            how,
        )
    hot_keys = _salt_counts(rows if hot_among is None else hot_among, keys)
    return (
        _salt_rows(rows, hot_keys, keys)
        .join(_replicate_lookup(lookup, hot_keys, keys), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_salted(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join like ``join_lookup``, but always salt and never broadcast the lookup. Use when it grows with ``rows``."""
    hot_keys = _salt_counts(rows, keys)
    return (
        _salt_rows(rows, hot_keys, keys)
        .join(
            _replicate_lookup(lookup, hot_keys, keys).hint("merge"),
            [*keys, "_salt"],
            how,
        )
        .drop("_salt")
    )


@contextmanager
def repeated_lookups(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Prepare staged rows for repeated inner joins on ``key`` and yield a function that joins them to a lookup.

    The rows are salted, partitioned and cached once, so that each join shuffles only its lookup.
    A lookup must be narrow, have at most one row per key and contain only keys present in ``rows``. This
    ensures that if ``rows`` is small enough to broadcast, so is the lookup.
    """
    if fits_broadcast(rows):
        yield lambda lookup: rows.join(F.broadcast(lookup), key)
        return
    hot_keys = stage(_salt_counts(rows, [key]))
    salted = _salt_rows(rows, hot_keys.rows, [key]).repartition(
        get_shuffle_partitions(rows), key, "_salt"
    )
    with persisted(salted.sortWithinPartitions(key, "_salt")) as cached:
        yield lambda lookup: cached.join(
            _replicate_lookup(lookup, hot_keys.rows, [key]), [key, "_salt"]
        ).drop("_salt")
    hot_keys.discard()


def join_in_tiles(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join where both sides may be skewed.

    A hot key's matches are split into a grid of tiles, each joined independently. The partition count is
    fixed, because AQE sizes partitions by their input and would coalesce the tiles.
    """
    keys = [on] if isinstance(on, str) else list(on)
    split_counts = _estimate_hot_key_splits(keys, TILE_SIDE, _down=left, _across=right)
    tile_keys = [*keys, "_down", "_across"]

    def partition_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            df.join(F.broadcast(split_counts), keys, "left")
            .withColumn(salt_col, _row_salt(df, salt_col))
            .withColumn(replica_col, _explode_salts(replica_col))
            .repartition(get_shuffle_partitions(df), *tile_keys)
        )

    joined = partition_by_tile(left, "_down", "_across").join(
        partition_by_tile(right, "_across", "_down"), tile_keys
    )
    return joined.drop("_down", "_across")


def find_hot_keys(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Return a bounded set of ``key`` values with roughly ``size`` or more rows, for partitioning decisions."""
    return _estimate_hot_key_splits([key], size, _parts=rows).select(key)


def _estimate_hot_key_splits(
    keys: list[str], rows_per_split: int, **sides: DataFrame
) -> DataFrame:
    """Return the hottest keys, with each side's split count in a column named after that side.

    Row counts are estimated from a hash-based sample, which avoids shuffling all keys and is
    deterministic. The estimate affects only partitioning, never the join result.
    """
    sample_stride = max(1, rows_per_split // SAMPLES_PER_PARTITION)

    def sample_keys(side: str, rows: DataFrame) -> DataFrame:
        hashed = with_pushdown_barrier(
            rows.select(*keys, F.xxhash64(*rows.columns).alias("_hash")), "_hash"
        )
        return with_literal_columns(
            hashed.filter(F.pmod("_hash", F.lit(sample_stride)) == 0), _side=side
        )

    def estimate_splits(side: str) -> Column:
        num_splits = (
            F.floor(F.count_if(F.col("_side") == side) * sample_stride / rows_per_split)
            + 1
        )
        return F.least(num_splits, F.lit(MAX_KEY_SPLITS)).alias(side)

    split_counts = (
        union_by_name(sample_keys(side, rows) for side, rows in sides.items())
        .groupBy(*keys)
        .agg(*map(estimate_splits, sides))
    )
    total_splits = reduce(mul, map(F.col, sides))
    return (
        split_counts.filter(total_splits > 1)
        .orderBy(total_splits.desc(), *keys)
        .limit(MAX_HOT_KEYS)
    )


def _salt_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hot keys on the large side of a lookup join, with each key's salt count in ``_ways``."""
    hot_keys = _estimate_hot_key_splits(keys, ROWS_PER_PART, _parts=rows)
    return hot_keys.select(
        *keys,
        F.least(F.col("_parts") * SALTS_PER_PARTITION, F.lit(MAX_KEY_SPLITS)).alias(
            "_ways"
        ),
    )


def _salt_rows(rows: DataFrame, hot_keys: DataFrame, keys: list[str]) -> DataFrame:
    # Null join keys never match, so those rows can go to any partition.
    has_null_key = reduce(or_, [F.col(key).isNull() for key in keys])
    return (
        rows.join(F.broadcast(hot_keys), keys, "left")
        .withColumn(
            "_ways", F.when(has_null_key, MAX_KEY_SPLITS).otherwise(F.col("_ways"))
        )
        .withColumn("_salt", _row_salt(rows, "_ways"))
        .drop("_ways")
    )


def _replicate_lookup(
    lookup: DataFrame, hot_keys: DataFrame, keys: list[str]
) -> DataFrame:
    return (
        lookup.join(F.broadcast(hot_keys), keys, "left")
        .withColumn("_salt", _explode_salts("_ways"))
        .drop("_ways")
    )


def _row_salt(rows: DataFrame, salt_count_col: str) -> Column:
    return F.pmod(F.xxhash64(*rows.columns), F.coalesce(salt_count_col, F.lit(1)))


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(salt_count_col, F.lit(1)) - 1))

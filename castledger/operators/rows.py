"""General-purpose DataFrame transformations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns`` so that later filters don't recompute them. The data is unchanged.

    Spark pushes a filter below a projection by inlining the projected expression, so a field that is
    parsed and then filtered is parsed again for each predicate. A filter can't be pushed below the
    generator that produces its column, and a single-element generator has negligible overhead.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns)))).select(
        *df.columns
    )


def drop_missing(df: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows in which a required computed column is null or NaN. Empty strings are kept.

    Unlike ``dropna``, this tells Spark that the columns are non-null. Downstream joins then push down no
    additional filters, so two consumers of the result can share one scan.
    """
    filtered = with_pushdown_barrier(df, *required_cols)
    for name in required_cols:
        filtered = filtered.filter(F.col(name).isNotNull())
        if isinstance(df.schema[name].dataType, FloatType | DoubleType):
            filtered = filtered.filter(~F.isnan(name))
    return filtered


def with_scan_position(df: DataFrame) -> DataFrame:
    """Add a unique ``_position`` so that a shuffle can distribute duplicate rows across partitions.

    Use only directly after a file scan; elsewhere the IDs aren't deterministic across task retries.
    """
    return df.withColumn("_position", F.monotonically_increasing_id())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_literal_columns(df: DataFrame, **literals: object) -> DataFrame:
    """Prepend literal columns, for example to identify each row's source after a union."""
    return df.select(
        *[F.lit(value).alias(name) for name, value in literals.items()], "*"
    )


def add_column_suffix(df: DataFrame, suffix: str, *join_keys: str) -> DataFrame:
    """Rename all columns except ``join_keys`` to ``<name>_<suffix>`` to avoid ambiguous names in a join."""
    return df.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in df.columns if name not in join_keys}
    )


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return the latest row for each key by ``order_col``, which must be unique within a key.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    latest_values = [
        F.max_by(name, order_col).alias(name) for name in df.columns if name != key
    ]
    return df.groupBy(key).agg(*latest_values)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based row number as ``place``.

    For limits up to 1,000, Spark applies the group limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    ranked = df.withColumn("place", row_number).filter(F.col("place") <= limit)
    return ranked.withColumn("place", F.col("place").cast("bigint"))


def replace_by_key(
    stored: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the result of upserting ``changes`` into ``stored`` by ``key``."""
    return stored.join(changes.select(*key), list(key), "left_anti").unionByName(
        changes
    )

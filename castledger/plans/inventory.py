"""Inspect and profile the tables stored in a warehouse."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castledger.functions.text import is_blank
from castledger.operators.joins import join_lookup
from castledger.operators.rows import with_literal_columns, union_by_name
from castledger.schemas import WAREHOUSE_TABLES, TableSpec
from castledger.sources.warehouse import Warehouse


def read_all_rows(warehouse: Warehouse, specs: Iterable[TableSpec]) -> DataFrame:
    """Union the given tables by column name, adding ``table_name`` and filling missing columns with null."""
    return union_by_name(
        with_literal_columns(warehouse.table(spec).read(), table_name=spec.name)
        for spec in specs
    )


def describe_columns(
    warehouse: Warehouse, specs: Iterable[TableSpec] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return one row per column of each table's stored (not declared) schema, with the table's row count."""

    def describe_table(df: DataFrame) -> DataFrame:
        columns = [
            F.struct(
                F.lit(position).cast("bigint").alias("column_no"),
                F.lit(name).alias("column_name"),
                F.lit(dtype).alias("data_type"),
            )
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(F.count("*").alias("row_count")).select(
            F.inline(F.array(*columns)), "row_count"
        )

    return union_by_name(
        with_literal_columns(
            describe_table(warehouse.table(spec).read()), table_name=spec.name
        )
        for spec in specs
    )


def compute_control_totals(
    warehouse: Warehouse, specs: Iterable[TableSpec] = WAREHOUSE_TABLES
) -> DataFrame:
    """Compute per-table totals for reconciling two loads: row count, distinct rows, null ids and sum of ids.

    The last two are 0 for a table without ids. The sum is null if it overflows 64 bits.
    """

    def compute_table_totals(df: DataFrame) -> DataFrame:
        frequency = F.col("count")
        row_id = F.col("id") if "id" in df.columns else F.lit(0)
        id_sum = F.coalesce(F.sum(row_id.cast("decimal(19,0)") * frequency), F.lit(0))
        return (
            df.groupBy(*df.columns)
            .count()
            .agg(
                F.coalesce(F.sum(frequency), F.lit(0)).alias("row_count"),
                F.count("*").alias("distinct_rows"),
                F.coalesce(F.sum(F.when(row_id.isNull(), frequency)), F.lit(0)).alias(
                    "null_ids"
                ),
                id_sum.try_cast("bigint").alias("id_sum"),
            )
        )

    return union_by_name(
        with_literal_columns(
            compute_table_totals(warehouse.table(spec).read()), table_name=spec.name
        )
        for spec in specs
    )


def profile_columns(
    warehouse: Warehouse, specs: Iterable[TableSpec] = WAREHOUSE_TABLES
) -> DataFrame:
    """Compute exact statistics for each stored column, to detect missing data, invalid values and key skew.

    Reports row, null, blank and distinct counts, the frequency of the most common value, and the min and max
    value (length for strings). Each table is scanned once, and values are pre-aggregated before the shuffle.
    """
    columns_by_type = {"bigint": "whole", "double": "fraction", "string": "text"}

    def unpivot_values(df: DataFrame) -> DataFrame:
        """Unpivot into one value column per type, adding a zero-weight row per column so empty tables still appear."""
        value_structs = [
            F.struct(
                F.lit(name).alias("column_name"),
                *[
                    (
                        df[name] if source_dtype == dtype else F.lit(None).cast(dtype)
                    ).alias(columns_by_type[dtype])
                    for dtype in columns_by_type
                ],
            )
            for name, source_dtype in df.dtypes
        ]
        names_df = df.sparkSession.range(1, numPartitions=1).select(
            F.explode(F.lit(df.columns)).alias("column_name")
        )
        return union_by_name(
            [
                with_literal_columns(names_df, weight=0),
                with_literal_columns(
                    df.select(F.inline(F.array(*value_structs))), weight=1
                ),
            ]
        )

    frequency = F.col("copies")
    value_or_length = F.coalesce("fraction", "whole", F.length("text"))

    def frequency_if(condition: Column) -> Column:
        return F.when(condition, frequency).otherwise(0)

    return (
        union_by_name(
            with_literal_columns(
                unpivot_values(warehouse.table(spec).read()), table_name=spec.name
            )
            for spec in specs
        )
        .groupBy("table_name", "column_name", *columns_by_type.values())
        .agg(F.sum("weight").alias("copies"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(frequency_if(value_or_length.isNull())).alias("null_count"),
            F.sum(frequency_if(is_blank(F.col("text")))).alias("blank_count"),
            F.count(value_or_length).alias("distinct_count"),
            F.max(frequency_if(value_or_length.isNotNull())).alias("top_count"),
            F.min(value_or_length).alias("min_value"),
            F.max(value_or_length).alias("max_value"),
        )
    )


def with_storage_order(table_df: DataFrame, key: str) -> DataFrame:
    """Add ``place``, the 1-based position of the first row with the same ``key``, reading files in name order."""
    df = table_df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    # This unpartitioned window only processes one row per file.
    preceding_files_window = Window.orderBy("_file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    row_offset = F.coalesce(F.sum("count").over(preceding_files_window), F.lit(0))
    file_offsets = (
        df.groupBy("_file").count().select("_file", row_offset.alias("_before"))
    )
    # Wrap the join key in a struct to make the join null-safe.
    keyed_df = df.withColumn("_key", F.struct(key))
    first_occurrences = join_lookup(
        keyed_df.groupBy("_key", "_file").agg(F.min("_row").alias("_row")),
        file_offsets,
        "_file",
    )
    key_positions = first_occurrences.groupBy("_key").agg(
        F.min(F.col("_before") + F.col("_row") + 1).alias("place")
    )
    return join_lookup(keyed_df, key_positions, "_key").select(
        "place", *table_df.columns
    )

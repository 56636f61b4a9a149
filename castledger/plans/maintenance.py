"""Compaction and incremental update jobs that maintain tables without a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castledger.operators.joins import join_lookup
from castledger.operators.rows import drop_missing, latest_per_key, with_scan_position
from castledger.operators.stages import materialize
from castledger.plans.cleaning import (
    ACTOR_COUNT,
    DIRECTOR_COUNT,
    female_tallies,
    parse_people,
    filter_reportable_years,
)
from castledger.schemas import FEMALE, FEMALE_COUNT, TableSpec
from castledger.sources.folder_tables import FolderTable
from castledger.sources.warehouse import FolderWarehouse

# Yearly counts per export, including years with only directors or only actors, which ``female_count`` excludes.
FEMALE_TALLIES = TableSpec("female_tallies", FEMALE_COUNT.schema)


def compact(table: FolderTable) -> DataFrame:
    """Deduplicate a table and compact its files. The old data stays readable until the rewrite completes.

    Returns the distinct rows with ``copies``, each row's count before deduplication. The report is lazy
    and is only computed if it is read.
    """
    previous_df = table.rewrite(lambda df: df.distinct())
    return previous_df.groupBy(*previous_df.columns).agg(F.count("*").alias("copies"))


def merge_files(table: FolderTable) -> None:
    """Compact the small files written by micro-batches into a few large files, keeping every row."""
    table.rewrite(lambda df: df.hint("rebalance"))


def merge_people(table: FolderTable, export: DataFrame) -> DataFrame:
    """Upsert an incremental people export into ``actors`` or ``directors`` by id. The merge is idempotent.

    ``export`` has the string columns of a people file plus ``line_no``. The last line for each id replaces
    all stored rows with that id, or deletes them if it isn't a female row with a first and last name.
    Returns the merged table with each row's ``origin``: kept, updated or inserted.
    """
    changes = materialize(
        latest_per_key(
            drop_missing(parse_people(export, "line_no"), "id"), "id", "line_no"
        )
    )
    changed_ids = changes.select("id")
    upserts = changes.filter(
        (F.col("gender") == FEMALE) & F.col("name").isNotNull()
    ).drop("line_no")

    def apply_changes(target_df: DataFrame) -> DataFrame:
        unchanged_df = join_lookup(
            with_scan_position(target_df), changed_ids, "id", "left_anti"
        )
        return unchanged_df.drop("_position").unionByName(upserts)

    previous_df = table.rewrite(apply_changes)
    existing_ids = (
        previous_df.select("id").distinct().withColumn("origin", F.lit("updated"))
    )
    origins = materialize(
        upserts.select("id")
        .join(existing_ids, "id", "left")
        .fillna({"origin": "inserted"})
    )
    merged_df = join_lookup(with_scan_position(table.read()), origins, "id", "left")
    return merged_df.drop("_position").fillna({"origin": "kept"})


def build_female_count(
    warehouse: FolderWarehouse, raw_directors: DataFrame, raw_actors: DataFrame
) -> None:
    """Rebuild ``female_count`` from full exports, along with ``female_tallies`` for incremental refreshes."""
    warehouse.ensure(FEMALE_TALLIES).replace(female_tallies(raw_directors, raw_actors))
    _rebuild_summary_from_tallies(warehouse)


def refresh_female_count(
    warehouse: FolderWarehouse,
    raw_directors: DataFrame,
    raw_actors: DataFrame,
    load_id: str,
) -> DataFrame:
    """Incrementally refresh the summary from ``build_female_count`` without rereading earlier exports.

    The refresh is idempotent per ``load_id``, so a resubmitted export is counted once. Returns the new
    summary with each year's ``status``: new, changed or same.
    """
    counts = F.struct(DIRECTOR_COUNT, ACTOR_COUNT)
    previous_df = (
        warehouse.table(FEMALE_COUNT).read().select("year", counts.alias("before"))
    )
    warehouse.table(FEMALE_TALLIES).append(
        female_tallies(raw_directors, raw_actors), load_id
    )
    status = (
        F.when(F.col("before").isNull(), "new")
        .when(F.col("before") == counts, "same")
        .otherwise("changed")
    )
    return (
        _rebuild_summary_from_tallies(warehouse)
        .join(previous_df, "year", "left")
        .withColumn("status", status)
        .drop("before")
    )


def _rebuild_summary_from_tallies(warehouse: FolderWarehouse) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in (DIRECTOR_COUNT, ACTOR_COUNT)]
    summary_table = warehouse.ensure(FEMALE_COUNT)
    summary_table.replace(
        filter_reportable_years(
            warehouse.table(FEMALE_TALLIES).read().groupBy("year").agg(*sum_exprs)
        )
    )
    return summary_table.read()

"""Dry runs of the warehouse jobs: each reads a snapshot folder, writes to scratch space and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castledger.operators.stages import frees_stages
from castledger.plans.cleaning import clean_genres, clean_people
from castledger.plans.derived import (
    SCORE_HISTORY,
    export_sorted_people,
    build_score_history,
)
from castledger.plans.inventory import profile_columns, describe_columns
from castledger.plans.loads import store_exports
from castledger.plans.maintenance import (
    build_female_count,
    merge_people,
    refresh_female_count,
)
from castledger.schemas import ACTORS, DIRECTORS, MOVIES_GENRES, MOVIES_TOPIC
from castledger.sources.locations import scratch_folder
from castledger.sources.snapshot import Snapshot
from castledger.sources.warehouse import FolderWarehouse, Warehouse
from castledger.streaming.ingest import ingest_topics
from castledger.streaming.runner import StreamSettings


def ensure_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the seven tables, load the genres, rerun table creation, and list the stored columns."""
    warehouse = FolderWarehouse.scratch(spark)
    warehouse.ensure_all()
    warehouse.table(MOVIES_GENRES).append(
        clean_genres(Snapshot(spark, folder).raw_genres)
    )
    warehouse.ensure_all()
    return describe_columns(warehouse)


def profile_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the seven tables and profile every stored column."""
    snapshot = Snapshot(spark, folder)
    warehouse = FolderWarehouse.scratch(spark)
    store_exports(snapshot.exports, warehouse)
    ingest_topics(snapshot.broker, warehouse, StreamSettings.scratch(spark))
    return profile_columns(warehouse)


@frees_stages
def merge_actor_export(spark: SparkSession, folder: str) -> DataFrame:
    """Load the actors, upsert the incremental export by id, and report each row's origin."""
    snapshot = Snapshot(spark, folder)
    actors_table = FolderWarehouse.scratch(spark).ensure(ACTORS)
    actors_table.append(clean_people(snapshot.raw_actors))
    return merge_people(actors_table, snapshot.later_actors)


@frees_stages
def merge_director_export(spark: SparkSession, folder: str) -> DataFrame:
    """Load the directors, upsert the incremental export by id, and report each row's origin."""
    snapshot = Snapshot(spark, folder)
    directors_table = FolderWarehouse.scratch(spark).ensure(DIRECTORS)
    directors_table.append(clean_people(snapshot.raw_directors))
    return merge_people(directors_table, snapshot.later_directors)


def female_count_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build female_count, refresh it from the incremental export only, and report which years changed."""
    snapshot = Snapshot(spark, folder)
    warehouse = FolderWarehouse.scratch(spark)
    build_female_count(warehouse, snapshot.raw_directors, snapshot.raw_actors)
    return refresh_female_count(
        warehouse, snapshot.later_directors, snapshot.later_actors, "later-export"
    )


def sorted_actors_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the cleaned actors as globally sorted files and read them back."""
    output_path = scratch_folder(spark, "sorted-actors").path
    export_sorted_people(Snapshot(spark, folder).raw_actors, output_path)
    return spark.read.parquet(output_path)


def movie_score_history(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the movie score history table, with the offset range in which each score was valid."""
    history_table = (warehouse or FolderWarehouse.scratch(spark)).ensure(SCORE_HISTORY)
    history_table.replace(
        build_score_history(Snapshot(spark, folder).messages(MOVIES_TOPIC))
    )
    return history_table.read()

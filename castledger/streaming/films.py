"""Streaming jobs that maintain the current state of each film in tables updated in place."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from castledger.catalogue import get_score_revisions
from castledger.functions.numbers import floor_div
from castledger.operators.joins import join_lookup
from castledger.operators.rows import latest_per_key, replace_by_key
from castledger.operators.stages import persisted, staged
from castledger.schemas import (
    BIGINT,
    DOUBLE,
    MOVIES_TOPIC,
    STRING,
    TableSpec,
    schema_of,
)
from castledger.sources.folder_tables import SlicedTable
from castledger.sources.topics import Broker
from castledger.sources.warehouse import FolderWarehouse
from castledger.streaming.runner import StreamSettings, start_batches

# Updating a film rewrites its whole slice, so this caps the rewrite. New films have nearby ids and touch few slices.
FILMS_PER_SLICE = 2**14

CURRENT_FILMS = TableSpec(
    "current_films",
    schema_of(
        id=BIGINT,
        msg_offset=BIGINT,
        title=STRING,
        year=BIGINT,
        score=DOUBLE,
        genre_id=BIGINT,
    ),
)
SCORES_BY_YEAR = TableSpec(
    "scores_by_year",
    schema_of(year=BIGINT, films=BIGINT, mean_score=DOUBLE, best_score=DOUBLE),
)

# Intermediate tables used to compute ``scores_by_year``.
_FILM_SCORES = TableSpec(
    "scores_by_film", schema_of(id=BIGINT, msg_offset=BIGINT, year=BIGINT, score=DOUBLE)
)
_SLICE_SCORES = TableSpec(
    "scores_by_slice",
    schema_of(
        slice=BIGINT, year=BIGINT, films=BIGINT, score_sum=DOUBLE, best_score=DOUBLE
    ),
)


def ensure_film_sliced_table(
    warehouse: FolderWarehouse, spec: TableSpec, films_per_slice: int | None
) -> SlicedTable:
    """Get or create a table sliced by film ``id`` range for upserts. The slice width is fixed at creation."""
    slice_width = films_per_slice or FILMS_PER_SLICE
    return warehouse.ensure_sliced(
        spec, floor_div(F.col("id"), slice_width), f"{slice_width} films per slice"
    )


def _upsert_newer(films: SlicedTable, revisions: DataFrame) -> set[int]:
    """Upsert revisions newer than the stored offset, and return the slice ids of all input revisions.

    Slices with no newer revision are not rewritten, and stored rows are never re-aggregated.
    """
    with staged(latest_per_key(revisions, "id", "msg_offset")) as latest:
        slice_ids = films.slices_of(latest.rows)
        stored_offsets = films.read(slice_ids).select(
            "id", F.col("msg_offset").alias("stored_offset")
        )
        is_newer = F.coalesce(F.col("msg_offset") > F.col("stored_offset"), F.lit(True))
        with persisted(
            join_lookup(latest.rows, stored_offsets, "id", "left").filter(is_newer)
        ) as updates:
            films.upsert(updates, partial(replace_by_key, key=["id"]))
    return slice_ids


def start_current_films(
    broker: Broker,
    warehouse: FolderWarehouse,
    settings: StreamSettings,
    films_per_slice: int | None = None,
) -> StreamingQuery:
    """Start upserting film messages into ``current_films`` by id.

    The row with the highest offset is kept, so replayed or out-of-order micro-batches do not affect the result.
    """
    films = ensure_film_sliced_table(warehouse, CURRENT_FILMS, films_per_slice)

    def upsert_batch(batch_df: DataFrame, _load_id: str) -> None:
        _upsert_newer(films, batch_df)

    return start_batches(
        get_score_revisions(broker.stream(MOVIES_TOPIC, in_order=True)),
        settings,
        "current-films",
        upsert_batch,
    )


def start_scores_by_year(
    broker: Broker,
    warehouse: FolderWarehouse,
    settings: StreamSettings,
    films_per_slice: int | None = None,
) -> StreamingQuery:
    """Start incrementally updating ``scores_by_year`` from the latest revision of each film.

    A running maximum does not support retractions. Instead, the job upserts each film's score, re-aggregates
    the affected slices, and merges the partial aggregates of all slices into the summary.
    """
    films = ensure_film_sliced_table(warehouse, _FILM_SCORES, films_per_slice)
    slice_aggregates, summary = warehouse.ensure_all([_SLICE_SCORES, SCORES_BY_YEAR])

    def process_batch(batch_df: DataFrame, _load_id: str) -> None:
        if affected_slices := _upsert_newer(films, batch_df):
            unchanged = slice_aggregates.read().filter(
                ~F.col("slice").isin(affected_slices)
            )
            slice_aggregates.refresh(
                unchanged.unionByName(
                    _aggregate_slices(films.read(affected_slices), films.slice_of)
                )
            )
            summary.refresh(_merge_slice_aggregates(slice_aggregates.read()))

    revisions = get_score_revisions(broker.stream(MOVIES_TOPIC, in_order=True)).select(
        *_FILM_SCORES.columns
    )
    return start_batches(revisions, settings, "scores-by-year", process_batch)


def _aggregate_slices(films: DataFrame, slice_expr: Column) -> DataFrame:
    return (
        films.filter(F.col("year") > 0)
        .groupBy(slice_expr.alias("slice"), "year")
        .agg(
            F.count("*").alias("films"),
            F.sum("score").alias("score_sum"),
            F.max("score").alias("best_score"),
        )
    )


def _merge_slice_aggregates(slice_aggregates: DataFrame) -> DataFrame:
    return slice_aggregates.groupBy("year").agg(
        F.sum("films").alias("films"),
        (F.sum("score_sum") / F.sum("films")).alias("mean_score"),
        F.max("best_score").alias("best_score"),
    )

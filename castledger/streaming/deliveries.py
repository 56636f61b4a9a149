"""Incrementally sessionize each film's casting messages into deliveries.

A late message can extend a delivery or merge two. Spark's session windows would either drop it or re-emit all
sessions in every micro-batch. Instead, messages are stored in hourly partitions and only the deliveries affected by
a micro-batch are aggregated: new ones from the micro-batch itself, and continued ones from the partitions they span.
A slot is a time bucket as long as the session gap, so a film's messages in one slot always share a delivery.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from castledger.functions.numbers import floor_div
from castledger.functions.times import to_micros, time_slot
from castledger.operators import joins
from castledger.operators.joins import join_lookup
from castledger.operators.rows import (
    with_literal_columns,
    union_by_name,
    with_scan_position,
)
from castledger.operators.stages import persisted, staged
from castledger.plans.parsing import parse_accepted_messages
from castledger.schemas import BIGINT, ROLES_TOPIC, TIMESTAMP, TableSpec, schema_of
from castledger.sources.folder_tables import PeriodTable, SlicedTable
from castledger.sources.topics import Broker
from castledger.sources.warehouse import FolderWarehouse
from castledger.streaming.films import ensure_film_sliced_table
from castledger.streaming.runner import StreamSettings, start_batches

# Session gap: a message more than this long after the previous one starts a new delivery.
DELIVERY_GAP = timedelta(minutes=5)

CAST_DELIVERIES = TableSpec(
    "cast_deliveries",
    schema_of(
        id=BIGINT,
        first_time=TIMESTAMP,
        last_time=TIMESTAMP,
        messages=BIGINT,
        actors=BIGINT,
    ),
)
# One row per message.
_MENTIONS = TableSpec(
    "cast_mentions", schema_of(id=BIGINT, slot=BIGINT, actor_id=BIGINT)
)
_SLOTS_PER_HOUR = timedelta(hours=1) // DELIVERY_GAP


def start_cast_deliveries(
    broker: Broker,
    warehouse: FolderWarehouse,
    settings: StreamSettings,
    films_per_slice: int | None = None,
) -> StreamingQuery:
    """Start maintaining ``cast_deliveries``: each delivery's time range, message count and distinct actor count."""
    deliveries_table = ensure_film_sliced_table(
        warehouse, CAST_DELIVERIES, films_per_slice
    )
    mentions_table = warehouse.ensure_periods(_MENTIONS, _hour())

    def process_batch(batch: DataFrame, load_id: str) -> None:
        is_hot_slot = (F.count("*") >= joins.ROWS_PER_PART).alias("crowded")
        with persisted(batch), staged(
            batch.groupBy("id", "slot").agg(*_time_span_aggregates(), is_hot_slot)
        ) as batch_slots:
            if batch_slots.count:
                mentions_table.append(batch, load_id)
                existing_df = deliveries_table.read(
                    deliveries_table.slices_of(batch_slots.rows)
                )
                hot_slots_df = batch_slots.rows.filter("crowded")
                _upsert_deliveries(
                    deliveries_table,
                    _find_affected_slots(existing_df, batch_slots.rows),
                    mentions_table,
                    batch,
                    hot_slots_df,
                )

    msg_time = F.col("msg_time")
    span_columns = {
        "slot": _slot(msg_time),
        "first_time": msg_time,
        "last_time": msg_time,
    }
    messages_df = parse_accepted_messages(
        broker.stream(ROLES_TOPIC), ROLES_TOPIC, "id"
    ).withColumns(span_columns)
    return start_batches(
        messages_df.select("id", "actor_id", *span_columns),
        settings,
        "cast-deliveries",
        process_batch,
    )


def _slot(timestamp: Column) -> Column:
    return time_slot(timestamp, DELIVERY_GAP)


def _hour() -> Column:
    return floor_div(F.col("slot"), _SLOTS_PER_HOUR)


def _time_span_aggregates() -> list[Column]:
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]


def _find_affected_slots(
    existing_df: DataFrame, batch_slots_df: DataFrame
) -> DataFrame:
    """Return one row per ``slot`` of each delivery with new messages, along with its updated time range.

    A delivery is ``continued`` if it extends or merges existing deliveries.
    The windows run over a film's deliveries and new slots, so their size does not depend on its message count.
    """
    candidates_df = existing_df.join(
        batch_slots_df.select("id").distinct(), "id", "left_semi"
    )
    film_window = Window.partitionBy("id").orderBy("first_time", "gained")
    prev_max_end = F.max(F.unix_micros("last_time")).over(
        film_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("first_time") - prev_max_end
    slots = F.sequence(_slot(F.col("first_time")), _slot(F.col("last_time")))
    return (
        union_by_name(
            [
                with_literal_columns(candidates_df, gained=False),
                with_literal_columns(batch_slots_df, gained=True),
            ]
        )
        .withColumn("opens", gap_micros > to_micros(DELIVERY_GAP))
        .withColumn("delivery", F.count_if("opens").over(film_window))
        .groupBy("id", "delivery")
        .agg(
            *_time_span_aggregates(),
            F.bool_or("gained").alias("touched"),
            F.bool_or(~F.col("gained")).alias("continued"),
        )
        .filter("touched")
        .select(
            "id", "first_time", "last_time", "continued", F.explode(slots).alias("slot")
        )
    )


def _upsert_deliveries(
    deliveries_table: SlicedTable,
    affected_slots_df: DataFrame,
    mentions_table: PeriodTable,
    batch: DataFrame,
    hot_slots_df: DataFrame,
) -> None:
    """Recompute counts for the affected deliveries and upsert them, replacing the deliveries they extend or merge.

    ``mentions_table`` already includes the batch. An hourly partition is read from it only if it contains a continued
    delivery or a slot in ``hot_slots_df``. For all other hours, the batch has every relevant message and no hot keys.
    """
    with staged(affected_slots_df) as affected_slots:
        continued_df = affected_slots.rows.filter("continued")
        hours = mentions_table.periods_of(union_by_name([continued_df, hot_slots_df]))
        mentions_df = with_scan_position(mentions_table.read(hours))
        remaining_batch_df = batch.filter(~_hour().isin(hours)).select(
            *_MENTIONS.columns
        )
        delivery_counts_df = (
            join_lookup(
                union_by_name([mentions_df, remaining_batch_df]),
                affected_slots.rows,
                ["id", "slot"],
                hot_among=mentions_df,
            )
            .groupBy("id", "first_time", "last_time")
            .agg(
                F.count("*").alias("messages"),
                F.count_distinct("actor_id").alias("actors"),
            )
        )

        def merge_deliveries(
            existing_df: DataFrame, recomputed_df: DataFrame
        ) -> DataFrame:
            first_slot_df = existing_df.withColumn("slot", _slot(F.col("first_time")))
            return (
                first_slot_df.join(continued_df, ["id", "slot"], "left_anti")
                .drop("slot")
                .unionByName(recomputed_df)
            )

        with persisted(delivery_counts_df) as updates_df:
            deliveries_table.upsert(updates_df, merge_deliveries)

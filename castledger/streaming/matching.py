"""Streaming jobs that join messages from two topics on film id and event time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from castledger.functions.times import time_slot
from castledger.operators.joins import join_in_tiles, join_lookup
from castledger.operators.rows import drop_missing, with_literal_columns, union_by_name
from castledger.operators.stages import persisted, staged
from castledger.plans.parsing import parse_accepted_messages, parse_messages
from castledger.schemas import (
    BIGINT,
    DIRECTORS_TOPIC,
    DOUBLE,
    MOVIES_TOPIC,
    ROLES_TOPIC,
    STRING,
    TIMESTAMP,
    TableSpec,
    schema_of,
)
from castledger.sources.topics import Broker
from castledger.sources.warehouse import FolderWarehouse
from castledger.streaming.runner import StreamSettings, start_batches

PAIRING_WINDOW = timedelta(minutes=15)
ANNOUNCEMENT_WINDOW = timedelta(hours=1)

FILM_DIRECTOR_PAIRS = TableSpec(
    "film_director_pairs",
    schema_of(
        movie_offset=BIGINT,
        director_offset=BIGINT,
        id=BIGINT,
        title=STRING,
        score=DOUBLE,
        director_id=BIGINT,
    ),
)
# Append-only changelog: one row when an alert is raised, and another if it is withdrawn.
ROLE_ALERTS = TableSpec(
    "role_alerts",
    schema_of(
        msg_offset=BIGINT,
        msg_time=TIMESTAMP,
        id=BIGINT,
        actor_id=BIGINT,
        slot=BIGINT,
        withdrawn=BooleanType(),
    ),
)
_ANNOUNCEMENTS = TableSpec(
    "film_announcements", schema_of(id=BIGINT, slot=BIGINT, msg_time=TIMESTAMP)
)
# One row per message eligible for pairing. ``batch`` is a hash of its micro-batch's load id.
_PAIRABLE_MESSAGES = TableSpec(
    "pairable_messages",
    schema_of(
        id=BIGINT,
        msg_offset=BIGINT,
        msg_time=TIMESTAMP,
        title=STRING,
        score=DOUBLE,
        director_id=BIGINT,
        batch=BIGINT,
    ),
)


def start_film_director_pairs(
    broker: Broker, warehouse: FolderWarehouse, settings: StreamSettings
) -> StreamingQuery:
    """Start joining scored film messages to director messages sent within ``PAIRING_WINDOW`` of them.

    A stream-stream join would either need unbounded state or drop late data. Instead, each message is stored once
    in an hourly partition, and each micro-batch is joined against its own and adjacent partitions.
    """
    pairs = warehouse.ensure(FILM_DIRECTOR_PAIRS)
    messages = warehouse.ensure_periods(
        _PAIRABLE_MESSAGES, time_slot(F.col("msg_time"), timedelta(hours=1))
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        batch_hash = F.xxhash64(F.lit(load_id))
        if hours := messages.append(batch_df.withColumn("batch", batch_hash), load_id):
            with staged(
                messages.read(hours, margin=1).withColumn(
                    "is_new", F.col("batch") == batch_hash
                )
            ) as candidates:
                pairs.append(find_new_pairs(candidates.rows), load_id)

    combined = union_by_name(
        parse_accepted_messages(broker.stream(topic), topic, "id")
        for topic in (MOVIES_TOPIC, DIRECTORS_TOPIC)
    )
    return start_batches(
        combined.select(*_PAIRABLE_MESSAGES.columns[:-1]),
        settings,
        "film-director-pairs",
        process_batch,
    )


def find_new_pairs(messages: DataFrame) -> DataFrame:
    """Return the film-director message pairs in which at least one side has ``is_new`` set.

    The join key includes a time slot, so messages far apart in time are never compared. Two old messages are
    never compared either. To handle skew, large slots are split into tiles according to their size.
    """
    # A director message's join interval is exactly one slot long, so it overlaps exactly two slots.
    slot_length = 2 * PAIRING_WINDOW
    event_time = F.col("msg_time")
    window_bounds = [event_time - PAIRING_WINDOW, event_time + PAIRING_WINDOW]
    movies = messages.filter(F.col("director_id").isNull()).select(
        "id",
        time_slot(event_time, slot_length).alias("slot"),
        F.col("is_new").alias("movie_is_new"),
        F.col("msg_offset").alias("movie_offset"),
        event_time.alias("movie_time"),
        "title",
        "score",
    )
    directors = (
        messages.filter(F.col("director_id").isNotNull())
        .select(
            "id",
            "is_new",
            F.col("msg_offset").alias("director_offset"),
            "msg_time",
            "director_id",
        )
        .withColumn(
            "slot",
            F.explode(
                F.array(*[time_slot(bound, slot_length) for bound in window_bounds])
            ),
        )
        .withColumn("movie_is_new", F.explode(F.lit([True, False])))
        .filter(F.col("is_new") | F.col("movie_is_new"))
    )
    return join_in_tiles(movies, directors, ["id", "slot", "movie_is_new"]).filter(
        F.col("movie_time").between(*window_bounds)
    )


def start_role_alerts(
    broker: Broker, warehouse: FolderWarehouse, settings: StreamSettings
) -> StreamingQuery:
    """Start raising alerts for casting messages with no matching film message within ``ANNOUNCEMENT_WINDOW``.

    A stream-stream outer join would delay alerts until the watermark passes and drop film messages that arrive
    after it. Instead, alerts are raised immediately and withdrawn whenever a matching film message arrives.
    Only the hourly partitions that a micro-batch can affect are read.
    """
    announcements, alerts = (
        warehouse.ensure_periods(spec, F.col("slot"))
        for spec in (_ANNOUNCEMENTS, ROLE_ALERTS)
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with persisted(batch_df):
            new_roles = batch_df.filter("is_role").drop("is_role")
            announcement_hours = announcements.append(
                batch_df.filter(~F.col("is_role")), load_id
            )
            affected_hours = {
                hour + delta for hour in announcement_hours for delta in (-1, 0, 1)
            }
            nearby_announcements = announcements.read(
                affected_hours | alerts.periods_of(new_roles), margin=1
            )
            alerts.append(
                _compute_alert_changes(
                    new_roles,
                    _get_active_alerts(alerts.read(affected_hours)),
                    nearby_announcements,
                ),
                load_id,
            )

    roles = parse_accepted_messages(broker.stream(ROLES_TOPIC), ROLES_TOPIC, "id")
    films = drop_missing(
        parse_messages(broker.stream(MOVIES_TOPIC), MOVIES_TOPIC), "id"
    )
    combined = union_by_name(
        [
            with_literal_columns(
                roles.select("id", "msg_time", "msg_offset", "actor_id"), is_role=True
            ),
            with_literal_columns(films.select("id", "msg_time"), is_role=False),
        ]
    )
    messages_with_slot = combined.withColumn(
        "slot", time_slot(F.col("msg_time"), ANNOUNCEMENT_WINDOW)
    )
    return start_batches(messages_with_slot, settings, "role-alerts", process_batch)


def standing_alerts(warehouse: FolderWarehouse) -> DataFrame:
    """Return the active (raised and not withdrawn) alerts as ``msg_offset, msg_time, id, actor_id``."""
    return _get_active_alerts(warehouse.table(ROLE_ALERTS).read()).drop("slot")


def _get_active_alerts(changelog: DataFrame) -> DataFrame:
    withdrawn_offsets = changelog.filter("withdrawn").select("msg_offset")
    return (
        changelog.filter(~F.col("withdrawn"))
        .join(withdrawn_offsets, "msg_offset", "left_anti")
        .drop("withdrawn")
    )


def _compute_alert_changes(
    new_roles: DataFrame, active_alerts: DataFrame, announcements: DataFrame
) -> DataFrame:
    """Return the rows to append to the alert changelog. Each hour of the changelog is independent of the others."""
    candidates = union_by_name(
        [
            with_literal_columns(new_roles, has_alert=False),
            with_literal_columns(active_alerts, has_alert=True),
        ]
    )
    is_announced = F.col("announced")
    has_alert = F.col("has_alert")
    should_raise = ~has_alert & ~is_announced
    should_withdraw = has_alert & is_announced
    return (
        _with_announced_flag(candidates, announcements)
        .filter(should_raise | should_withdraw)
        .withColumn("withdrawn", should_withdraw)
    )


def _with_announced_flag(roles: DataFrame, announcements: DataFrame) -> DataFrame:
    """Add the ``announced`` flag, using a lookup aggregated to one row per film and slot to avoid join fan-out.

    A film message's window covers all of its own slot, the start of the next slot and the end of the
    previous one. Only the latest upper bound and earliest lower bound are needed for each slot.
    """
    event_time = F.col("msg_time")
    slot_delta = F.col("step")
    coverage = (
        announcements.withColumn("step", F.explode(F.lit([-1, 0, 1])))
        .groupBy("id", (F.col("slot") + slot_delta).alias("slot"))
        .agg(
            F.max(F.when(slot_delta >= 0, event_time + ANNOUNCEMENT_WINDOW)).alias(
                "covered_until"
            ),
            F.min(F.when(slot_delta < 0, event_time - ANNOUNCEMENT_WINDOW)).alias(
                "covered_from"
            ),
        )
    )
    is_announced = F.coalesce(
        (event_time <= F.col("covered_until")) | (event_time >= F.col("covered_from")),
        F.lit(False),
    )
    return join_lookup(roles, coverage, ["id", "slot"], "left").withColumn(
        "announced", is_announced
    )

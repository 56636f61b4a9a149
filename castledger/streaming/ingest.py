"""Streaming jobs that ingest topics into append-only tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from castledger.catalogue import deduplicate_people
from castledger.functions.messages import decode_message
from castledger.functions.text import is_blank, strip_space
from castledger.operators.joins import join_lookup
from castledger.operators.rows import with_literal_columns
from castledger.operators.stages import persisted, sized
from castledger.plans.parsing import parse_accepted_messages, field_text, parse_messages
from castledger.schemas import (
    ACTORS,
    BIGINT,
    ROLES,
    ROLES_TOPIC,
    STRING,
    TOPICS,
    TableSpec,
    Topic,
    schema_of,
)
from castledger.sources.topics import Broker
from castledger.sources.warehouse import Warehouse
from castledger.streaming.runner import (
    StopCondition,
    StreamSettings,
    make_append_handler,
    run_streams,
    start_batches,
)

QUARANTINED_MESSAGES = TableSpec(
    "quarantined_messages",
    schema_of(topic=STRING, msg_offset=BIGINT, message=STRING, reason=STRING),
)
DISTINCT_ROLES = TableSpec("distinct_roles", ROLES.schema)
FEMALE_ROLES = TableSpec(
    "female_roles",
    schema_of(msg_offset=BIGINT, id=BIGINT, actor_id=BIGINT, name=STRING, role=STRING),
)


def start_ingest(
    broker: Broker,
    warehouse: Warehouse,
    settings: StreamSettings,
    topic: Topic,
    *,
    strip_terminator: bool = False,
    keep_offset: bool = False,
    keep_partition: bool = False,
    quarantine: bool = False,
) -> StreamingQuery:
    """Start appending a topic's accepted messages to its table. The query is stateless and needs no shuffle.

    ``strip_terminator`` removes each message's trailing newline, which also causes blank roles to be rejected.
    ``keep_offset`` stores each row's ``msg_offset``, and ``keep_partition`` stores its ``partition_no`` and
    ``partition_offset``. Neither option may change once the table exists.
    ``quarantine`` writes rejected messages to ``quarantined_messages`` with the rejection reason.
    """
    metadata_cols = {"msg_offset": F.col("msg_offset")} if keep_offset else {}
    metadata_cols |= broker.position() if keep_partition else {}
    table = warehouse.ensure(topic.table.with_leading(*metadata_cols))
    messages = broker.stream(topic)
    job = f"ingest-{topic.name}"
    if not quarantine:
        accepted = parse_accepted_messages(
            messages, topic, strip_terminator=strip_terminator
        ).withColumns(metadata_cols)
        return start_batches(
            accepted.select(*metadata_cols, *topic.fields),
            settings,
            job,
            make_append_handler(table),
        )

    quarantine_table = warehouse.ensure(QUARANTINED_MESSAGES)

    def route_batch(batch_df: DataFrame, load_id: str) -> None:
        with persisted(batch_df):
            table.append(
                batch_df.filter(F.col("reason").isNull()).withColumns(metadata_cols),
                load_id,
            )
            quarantine_table.append(
                with_literal_columns(
                    batch_df.dropna(subset=["reason"]), topic=topic.name
                ),
                load_id,
            )

    return start_batches(
        validate_messages(messages, topic, strip_terminator), settings, job, route_batch
    )


def ingest_topics(
    broker: Broker,
    warehouse: Warehouse,
    settings: StreamSettings,
    topics: Iterable[Topic] = TOPICS,
    until: StopCondition | None = None,
    **options: bool,
) -> None:
    """Run ``start_ingest`` for the topics concurrently, each with its own checkpoint; see ``run_streams``."""
    run_streams(
        (
            start_ingest(broker, warehouse, settings, topic, **options)
            for topic in topics
        ),
        until,
    )


def validate_messages(
    messages: DataFrame, topic: Topic, strip_terminator: bool = False
) -> DataFrame:
    """Parse every message, and populate ``reason`` and the raw ``message`` text for rejected ones."""
    parsed = parse_messages(messages, topic, strip_terminator)
    validated = parsed.withColumn("reason", _rejection_reason(topic, strip_terminator))
    rejected_message = F.when(
        F.col("reason").isNotNull(), decode_message(F.col("value"))
    )
    return validated.select(
        "msg_offset", *topic.fields, "reason", rejected_message.alias("message")
    )


def _rejection_reason(topic: Topic, reject_blank: bool) -> Column:
    required_text = field_text(topic, topic.required)
    is_accepted = F.col(topic.required).isNotNull()
    return (
        F.when(
            is_accepted & ~is_blank(required_text) if reject_blank else is_accepted,
            None,
        )
        .when(is_blank(decode_message(F.col("value"))), "blank_message")
        .when(required_text.isNull(), "missing_field")
        .when(is_blank(required_text), "blank_field")
        .otherwise("bad_number")
    )


def start_distinct_roles(
    broker: Broker, warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Start appending roles to ``distinct_roles``, deduplicated on ``id, actor_id, role``.

    State is never evicted, so duplicates are detected however late they arrive. An aggregation is used instead
    of ``dropDuplicates`` because it combines duplicates before the shuffle, avoiding skew from a hot key.
    A row is new if its earliest and latest micro-batch timestamps are equal.
    """
    roles = parse_accepted_messages(
        broker.stream(ROLES_TOPIC), ROLES_TOPIC, "id", "actor_id"
    )
    new_roles = (
        roles.withColumns(
            {"role": strip_space(F.col("role")), "batch_time": F.current_timestamp()}
        )
        .groupBy(*DISTINCT_ROLES.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )
    handler = make_append_handler(warehouse.ensure(DISTINCT_ROLES))
    return start_batches(
        new_roles, settings, "distinct-roles", handler, output_mode="update"
    )


def start_female_roles(
    broker: Broker, warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Start appending the roles played by women to ``female_roles``, enriched with the actor's name.

    At startup, a deduplicated snapshot of the warehouse's ``actors`` table is written to the job's
    checkpoint directory. Restart the job to pick up actors loaded since then.
    """
    table = warehouse.ensure(FEMALE_ROLES)
    job = "female-roles"
    lookup_path = f"{settings.checkpoints}/{job}/actors-{uuid.uuid4().hex}"
    deduplicate_people(warehouse.table(ACTORS).read(), "actor_id").write.parquet(
        lookup_path
    )
    actor_lookup = table.spark.read.parquet(lookup_path)

    def enrich_batch(batch_df: DataFrame, load_id: str) -> None:
        with sized(batch_df):
            table.append(join_lookup(batch_df, actor_lookup, "actor_id"), load_id)

    roles = parse_accepted_messages(broker.stream(ROLES_TOPIC), ROLES_TOPIC, "actor_id")
    return start_batches(
        roles.select("msg_offset", *ROLES_TOPIC.fields), settings, job, enrich_batch
    )

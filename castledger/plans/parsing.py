"""Parse messages into typed rows. All transforms support batch and streaming input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castledger.functions.messages import (
    field_at,
    decode_message,
    split_message,
    without_terminator,
)
from castledger.functions.numbers import parse_as
from castledger.functions.text import is_blank
from castledger.operators.rows import drop_missing
from castledger.schemas import STRING, Topic


def with_fields(messages: DataFrame, strip_terminator: bool = False) -> DataFrame:
    """Decode each message and split it into a ``fields`` array of strings."""
    text = decode_message(F.col("value"))
    return messages.withColumn(
        "fields", split_message(without_terminator(text) if strip_terminator else text)
    )


def field_text(topic: Topic, name: str) -> Column:
    """Extract a field's raw string from ``with_fields`` output; null if the message has too few fields."""
    return field_at(F.col("fields"), topic.fields.index(name))


def field_value(topic: Topic, name: str) -> Column:
    """Parse a field from ``with_fields`` output as the data type of its table column."""
    return parse_as(field_text(topic, name), topic.table.schema[name].dataType)


def parse_messages(
    messages: DataFrame, topic: Topic, strip_terminator: bool = False
) -> DataFrame:
    """Add ``fields`` and one typed column per topic field to every message.

    Fields are positional: missing ones are null, extra ones are ignored, and a separator inside a title
    shifts the remaining fields. The trailing line feed stays in the last field unless it is stripped.
    """
    typed_columns = {name: field_value(topic, name) for name in topic.fields}
    return with_fields(messages, strip_terminator).withColumns(typed_columns)


def parse_accepted_messages(
    messages: DataFrame,
    topic: Topic,
    *extra_required_fields: str,
    strip_terminator: bool = False,
) -> DataFrame:
    """Parse messages, dropping those missing the topic's required field or any of ``extra_required_fields``.

    A blank role arrives as a single line feed and therefore counts as present. ``strip_terminator`` removes
    the line feed and treats a blank required field as missing.
    """
    parsed_df = parse_messages(messages, topic, strip_terminator)
    accepted_df = drop_missing(parsed_df, topic.required, *extra_required_fields)
    if strip_terminator and topic.table.schema[topic.required].dataType == STRING:
        return accepted_df.filter(~is_blank(F.col(topic.required)))
    return accepted_df

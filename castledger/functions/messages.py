"""Column functions for parsing delimited messages."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"
TERMINATOR = "\n"


def decode_message(value: Column) -> Column:
    """Decode message bytes as UTF-8. Unlike ``decode``, this doesn't fail on invalid bytes."""
    return value.cast("string")


def without_terminator(text: Column) -> Column:
    """Remove a single trailing line feed, if present."""
    return F.when(
        text.endswith(TERMINATOR), F.left(text, F.length(text) - 1)
    ).otherwise(text)


def split_message(value: Column, separator: str = SEPARATOR) -> Column:
    """Split a message into fields, preserving empty fields and any trailing line feed. Quoting is not supported."""
    return F.split(decode_message(value), re.escape(separator))


def field_at(fields: Column, index: int) -> Column:
    """Return the field at a zero-based index, or null if out of range. Negative indices count from the end."""
    return F.try_element_at(fields, F.lit(index + 1 if index >= 0 else index))

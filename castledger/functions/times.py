"""Time helpers that don't depend on the session's time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from castledger.functions.numbers import floor_div


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def time_slot(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window of ``duration`` containing ``timestamp``, counted from the epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(duration))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, timedelta(days=1)).cast("int"))

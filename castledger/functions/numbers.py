"""Lenient numeric parsing for dirty text. Unparseable values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, IntegralType

_DECIMAL_PATTERN = r"^\s*+[+-]?\d++(?:\.\d*+)?\s*+\z"
_FRACTION_ONLY_PATTERN = r"^\s*+[+-]?\.\d*+\s*+\z"
_ASCII_TOKEN_PATTERN = r"^\s*+[!-~]++\s*+\z"

MIN_SCORE = 0.0
MAX_SCORE = 10.0


def to_int(text: Column) -> Column:
    """Parse a 32-bit integer, ignoring surrounding whitespace and truncating any fractional part.

    ``' 12'``, ``'+012'`` and ``'12.9'`` parse as 12 and ``'.5'`` as 0. ``'1e3'``, ``'n/a'`` and values that
    overflow 32 bits become null. A plain ``try_cast`` would reject ``'1999.0'``, which is common in exports.
    """
    integer_part = F.substring_index(text, ".", 1).try_cast("int")
    return F.when(text.rlike(_DECIMAL_PATTERN), integer_part).when(
        text.rlike(_FRACTION_ONLY_PATTERN), 0
    )


def to_float(text: Column) -> Column:
    """Parse a 32-bit float, ignoring surrounding whitespace. Malformed text and NaN become null."""
    number = F.nanvl(text.try_cast("float"), F.lit(None).cast("float"))
    return F.when(text.rlike(_ASCII_TOKEN_PATTERN), number)


def parse_as(text: Column, kind: DataType) -> Column:
    """Parse text for a column of type ``kind``. Numbers are parsed as 32-bit values and then widened."""
    if isinstance(kind, IntegralType):
        return to_int(text).cast(kind)
    if isinstance(kind, FractionalType):
        return to_float(text).cast(kind)
    return text


def is_valid_score(score: Column) -> Column:
    """Check that a score is within the rating scale. A message with misaligned fields may have a year here."""
    return score.between(MIN_SCORE, MAX_SCORE)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Compute integer floor division, staying exact even where a double would lose precision."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def decade_of(year: Column) -> Column:
    """Return the first year of the decade."""
    return year - F.pmod(year, F.lit(10))

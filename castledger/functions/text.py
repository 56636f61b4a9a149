"""Text helpers. Only the six ASCII whitespace characters count as whitespace; a non-breaking space does not."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that ``\s`` matches in a Java regex.
WHITESPACE = " \t\n\x0b\f\r"


def empty_as_null(text: Column) -> Column:
    """Convert empty strings, which exports use for missing values, to null. Whitespace-only strings are kept."""
    return F.when(text != "", text)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or whitespace-only. Return null for null input."""
    return ~text.rlike(r"\S")


def strip_space(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def fold_text(text: Column) -> Column:
    """Normalize free text for comparison: collapse whitespace, trim and lowercase. Accents are preserved."""
    return F.lower(F.trim(F.regexp_replace(text, r"\s+", " ")))


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join first and last name with a space. Return null if either is null, to avoid partial names."""
    return F.concat(first_name, F.lit(" "), last_name)

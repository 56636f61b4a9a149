"""Helpers for the document schema shared by all operators: an integer ``doc_id`` and a ``text``, both nullable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castledger.operators.stages import materialize


def sanitize_text(text: str | Column = "text") -> Column:
    """Convert null text to an empty string and replace invalid UTF-8 bytes."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, sanitized ``text`` and ``extra_cols`` to avoid name collisions with output columns."""
    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text"), *extra_cols
    )


def document_key() -> Column:
    """Build a join and sort key that orders documents by id (nulls last), then by text hash.

    Rows with the same id and text have the same key. The key is a struct, so it matches in joins even for a null id.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def nest_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with all its columns nested in a ``document`` struct to avoid name collisions."""
    # A stored key has nullable fields. Match that schema, or a join would cast the key and lose its partitioning.
    key = document_key().cast(
        "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"
    )
    return docs.select(key.alias("key"), F.struct("*").alias("document"))


def unnest_documents(nested_docs: DataFrame) -> DataFrame:
    return nested_docs.select("document.*")


def bounded_sample(df: DataFrame, sample_hash: Column, limit: int) -> DataFrame:
    """Return a materialized sample of at most ``limit`` rows with the smallest 64-bit ``sample_hash``.

    Rows whose hash is far too large to be selected are filtered out during the scan.
    """
    fraction = (2 * limit + 100) / max(df.count(), 1)
    candidates = df.filter(sample_hash / 2.0**64 + 0.5 <= fraction)
    return materialize(candidates.orderBy(sample_hash).limit(limit))

"""Audits of the rows and values that the loads reject."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castledger.functions.numbers import to_int
from castledger.functions.text import is_blank
from castledger.operators.rows import with_literal_columns, union_by_name
from castledger.plans.cleaning import (
    integer_field,
    union_female_rows,
    person_name,
    text_field,
)
from castledger.plans.parsing import field_text, with_fields
from castledger.schemas import BIGINT, FEMALE, Topic
from castledger.sources.exports import Exports
from castledger.sources.snapshot import RAW_ACTORS, RAW_DIRECTORS, RAW_GENRES

LOADED = "loaded"
PARSE_STATUSES = ("missing", "rejected", "truncated", "intact")


def classify_load_outcomes(exports: Exports) -> DataFrame:
    """Tag every raw export row with its ``source`` and ``outcome``: loaded, or the first rejection reason."""
    person_reject_reason = (
        F.when(text_field("gender").isNull(), "no_gender")
        .when(F.col("gender") != FEMALE, "not_female")
        .when(person_name().isNull(), "no_name")
    )
    genre_reject_reason = F.when(text_field("genre").isNull(), "no_genre")
    sources = [
        (RAW_DIRECTORS, exports.directors, person_reject_reason),
        (RAW_ACTORS, exports.actors, person_reject_reason),
        (RAW_GENRES, exports.genres, genre_reject_reason),
    ]
    return union_by_name(
        with_literal_columns(raw_df, source=name, outcome=reason.otherwise(LOADED))
        for name, raw_df, reason in sources
    )


def audit_load(exports: Exports, quarantine_path: str) -> DataFrame:
    """Write rejected rows to a new folder at ``quarantine_path``, and count rows by source and outcome."""
    outcomes = classify_load_outcomes(exports)
    outcomes.filter(F.col("outcome") != LOADED).write.parquet(quarantine_path)
    return outcomes.groupBy("source", "outcome").agg(
        F.count("*").alias("row_count"),
        F.count_if(integer_field("id").isNull()).alias("null_ids"),
        F.count_if(integer_field("year").isNull()).alias("null_years"),
    )


def audit_numeric_fields(
    exports: Exports, messages_by_topic: Mapping[Topic, DataFrame]
) -> DataFrame:
    """Count the missing, rejected, truncated and intact values of every id and year field."""
    export_dfs = {
        RAW_DIRECTORS: exports.directors,
        RAW_ACTORS: exports.actors,
        RAW_GENRES: exports.genres,
    }
    dfs_by_source = {
        name: raw_df.select("id", "year") for name, raw_df in export_dfs.items()
    }
    for topic, messages in messages_by_topic.items():
        integer_field_names = [
            name for name in topic.fields if topic.table.schema[name].dataType == BIGINT
        ]
        text_columns = [
            field_text(topic, name).alias(name) for name in integer_field_names
        ]
        dfs_by_source[f"msg_{topic.name}"] = with_fields(messages).select(text_columns)
    return union_by_name(
        with_literal_columns(_count_parse_statuses(df), source=name)
        for name, df in dfs_by_source.items()
    )


def _parse_status(text: Column) -> Column:
    return (
        F.when(text.isNull() | is_blank(text), "missing")
        .when(to_int(text).isNull(), "rejected")
        .when(text.rlike(r"\.0*+[1-9]"), "truncated")
        .otherwise("intact")
    )


def _count_parse_statuses(df: DataFrame) -> DataFrame:
    """Return one row of parse status counts per column, in a single pass that shuffles one row per task."""
    statuses = df.select(
        [_parse_status(F.col(name)).alias(name) for name in df.columns]
    )
    count_structs = [
        F.struct(
            F.lit(name).alias("field"),
            *[
                F.count_if(F.col(name) == status).alias(status)
                for status in PARSE_STATUSES
            ],
        )
        for name in df.columns
    ]
    return statuses.agg(F.array(*count_structs).alias("tallies")).select(
        F.inline("tallies")
    )


def reconcile_female_count(
    raw_directors: DataFrame, raw_actors: DataFrame
) -> DataFrame:
    """Compare the rows counted for ``female_count`` with the rows stored in the people tables, per year.

    Rows without a name account for the difference. ``status`` is reported, or the reason the year is excluded.
    """
    is_director = F.col("is_director")
    has_name = F.col("name").isNotNull()
    counts = (
        union_female_rows(raw_directors, raw_actors)
        .groupBy("year")
        .agg(
            F.count_if(is_director).alias("counted_directors"),
            F.count_if(is_director & has_name).alias("stored_directors"),
            F.count_if(~is_director).alias("counted_actors"),
            F.count_if(~is_director & has_name).alias("stored_actors"),
        )
    )
    status = (
        F.when(F.col("year").isNull(), "no_year")
        .when(F.col("counted_directors") == 0, "no_directors")
        .when(F.col("counted_actors") == 0, "no_actors")
        .otherwise("reported")
    )
    return counts.withColumn("status", status)

"""Yearly reports on women among the listed actors and directors. Counts are of rows, not distinct people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castledger.operators.rows import (
    with_pushdown_barrier,
    with_literal_columns,
    union_by_name,
)
from castledger.plans.cleaning import ACTOR_COUNT, DIRECTOR_COUNT, parse_people
from castledger.schemas import FEMALE, MALE

SMOOTHING_YEARS = 5


def gender_shares(raw_directors: DataFrame, raw_actors: DataFrame) -> DataFrame:
    """Count rows by gender per occupation and known year, with the female share as ``female / (female + male)``."""
    people = union_by_name(
        [
            with_literal_columns(parse_people(raw_directors), occupation="director"),
            with_literal_columns(parse_people(raw_actors), occupation="actor"),
        ]
    )
    female_count = F.count_if(F.col("gender") == FEMALE)
    male_count = F.count_if(F.col("gender") == MALE)
    return (
        with_pushdown_barrier(people, "year")
        .filter(F.col("year") > 0)
        .groupBy("occupation", "year")
        .agg(
            female_count.alias("female"),
            male_count.alias("male"),
            (F.count("*") - female_count - male_count).alias("other"),
            F.try_divide(female_count, female_count + male_count).alias("female_share"),
        )
    )


def count_trend(female_count: DataFrame) -> DataFrame:
    """Compute year-over-year changes, running totals and the rolling director-to-actor ratio from ``female_count``.

    Window frames are ranges of calendar years, so a missing year leaves a gap. They process only one row per year.
    """
    counts = female_count.filter(F.col("year") > 0).withColumnsRenamed(
        {DIRECTOR_COUNT: "directors", ACTOR_COUNT: "actors"}
    )
    cumulative_window = Window.orderBy("year")
    previous_year_window = cumulative_window.rangeBetween(-1, -1)
    rolling_window = cumulative_window.rangeBetween(1 - SMOOTHING_YEARS, 0)
    count_cols = ("directors", "actors")
    return counts.select(
        "year",
        *count_cols,
        *[
            (F.col(name) - F.sum(name).over(previous_year_window)).alias(
                f"{name}_change"
            )
            for name in count_cols
        ],
        *[
            F.sum(name).over(cumulative_window).alias(f"{name}_total")
            for name in count_cols
        ],
        (
            F.sum("directors").over(rolling_window)
            / F.sum("actors").over(rolling_window)
        ).alias(f"ratio_{SMOOTHING_YEARS}y"),
    )

"""Datasets derived from the raw inputs for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castledger.catalogue import get_score_revisions
from castledger.operators.ordering import (
    add_global_row_number,
    collapse_runs,
    with_range_blocks,
)
from castledger.operators.rows import with_scan_position
from castledger.plans.cleaning import clean_people
from castledger.schemas import BIGINT, DOUBLE, TableSpec, schema_of

SCORE_HISTORY = TableSpec(
    "movie_score_history",
    schema_of(
        id=BIGINT,
        version_no=BIGINT,
        score=DOUBLE,
        from_offset=BIGINT,
        to_offset=BIGINT,
        messages=BIGINT,
    ),
)


def export_sorted_people(raw_df: DataFrame, output_path: str) -> None:
    """Write the cleaned people to a new folder, sorted by id, year and name and numbered by ``row_no``.

    Each Parquet file is sorted, and reading the files in name order gives the global sort order.
    """
    numbered_df = add_global_row_number(
        with_scan_position(clean_people(raw_df)), "id", "year", "name", "_position"
    )
    numbered_df.select("row_no", "id", "name", "year", "gender").write.parquet(
        output_path
    )


def build_score_history(movie_messages: DataFrame) -> DataFrame:
    """Build each movie's score history (SCD Type 2), with the offset range and message count of each version.

    Consecutive messages with the same score form one version; reverting to an earlier score starts a new one.
    """
    revisions = get_score_revisions(movie_messages).select("id", "msg_offset", "score")
    revisions_with_blocks = with_range_blocks(
        revisions, "msg_offset", positions=movie_messages
    )
    return collapse_runs(revisions_with_blocks, "id", "msg_offset", "score").select(
        "id",
        F.col("run_no").alias("version_no"),
        "score",
        F.col("start").alias("from_offset"),
        F.col("next_start").alias("to_offset"),
        F.col("length").alias("messages"),
    )

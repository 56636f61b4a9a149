"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory (see
``castledger.llm.queries``). All stages except the last preserve their input columns, including extra columns with
any name. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castledger.llm.decontamination import (
    drop_contaminated,
    split_questions_and_answers,
)
from castledger.llm.line_dedup import drop_repeated_runs
from castledger.llm.quality import drop_low_quality, fit_quality_model
from castledger.llm.queries import dataset, pack_documents
from castledger.llm.simhash import drop_near_duplicates
from castledger.operators.stages import frees_stages, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained quality classifier, including those with null or blank text.

    Null ids and tags are not penalized, and duplicate rows get the same prediction. If the labels do not cover
    both classes, every document with at least one word is kept.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, dataset(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines, drop documents left empty as a result, and recompute ``n_chars``.

    Null and blank texts are unchanged. Null ids sort last, and rows with the same id and text get the same result.
    """
    return drop_repeated_runs(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of near duplicates.

    Null and blank texts form a single cluster. Exact duplicate rows also share a cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item. Null and blank texts are kept; ids and duplicates have no effect."""
    return drop_contaminated(
        docs, split_questions_and_answers(dataset(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of the packed sequences. To rebuild a sequence, concatenate its ``ids`` in ``offset`` order.

    Every row is packed, including duplicates and rows with null ids. Null or blank text yields only the EOS token id.
    """
    return pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


@frees_stages
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared checkpoint directory."""
    docs = dataset(spark, sf_dir, "documents")
    for _, function in STAGES:
        docs = _run_and_materialize(function, spark, docs, sf_dir)
    return docs


@frees_stages
def _run_and_materialize(
    function: Callable[..., DataFrame],
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
) -> DataFrame:
    return materialize(function(spark, docs, sf_dir))

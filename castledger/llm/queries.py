"""The operators with their production settings, as functions of ``(spark, corpus folder)``.

A corpus folder contains any of these Parquet datasets, each stored as ``<name>.parquet``:

- ``documents``: ``doc_id, text, lang, source, n_chars``
- ``labels``: ``doc_id, quality, toxic``, binary labels (0 or 1) for a subset of the documents
- ``benchmark``: ``item_id, text``
- ``embeddings``: ``vec_id, embedding``

The tokenizer file is loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castledger.llm.decontamination import find_leaks, split_questions_and_answers
from castledger.llm.licences import fit_licence_model, scan_licences
from castledger.llm.line_dedup import deduplicate_lines
from castledger.llm.lm_scoring import score_documents
from castledger.llm.neighbours import find_nearest_neighbours
from castledger.llm.packing import build_document_examples, pack_examples
from castledger.llm.quality import fit_quality_model, score_quality
from castledger.llm.simhash import near_duplicate_groups
from castledger.llm.token_files import read_token_files, write_token_files
from castledger.llm.tokenizing import TOKEN_ID_DTYPE
from castledger.llm.toxicity import fit_chain, score_toxicity, build_seeded_categories
from castledger.sources.locations import scratch_folder

TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 1
QUERY_EVERY = 50
NUM_FOLDS = 7
HELD_OUT_FOLD = 2


def dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each piece's position, binary ``ids`` and checksum."""
    sequences = pack_examples(
        build_document_examples(docs), get_tokenizer_path(), END_ID
    )
    piece_ids = F.substring(
        "ids",
        F.col("offset") * TOKEN_ID_DTYPE.itemsize + 1,
        F.col("length") * TOKEN_ID_DTYPE.itemsize,
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", piece_ids
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document with co-trained content and metadata classifiers."""
    docs = dataset(spark, folder, "documents")
    return score_quality(
        docs, fit_quality_model(docs, dataset(spark, folder, "labels"))
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = dataset(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    )


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the corpus through entropy-coded token files and return each document's position and checksum."""
    token_dir = scratch_folder(spark, "tokens").path
    write_token_files(
        dataset(spark, folder, "documents"), token_dir, get_tokenizer_path(), END_ID
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into sequences of 2,048 tokens and return one row per document piece."""
    return pack_documents(dataset(spark, folder, "documents")).drop("ids")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's code length under a context-tree model trained on six of the corpus's seven folds."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == HELD_OUT_FOLD
    return score_documents(dataset(spark, folder, "documents"), is_held_out)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within Hamming distance 2."""
    return near_duplicate_groups(dataset(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licence family that each document declares, with the matching paragraphs."""
    docs = dataset(spark, folder, "documents")
    return scan_licences(docs, fit_licence_model(docs))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items leaked in each document and their positions."""
    items = split_questions_and_answers(dataset(spark, folder, "benchmark"))
    return find_leaks(dataset(spark, folder, "documents"), items)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for insults, contempt, threats and overall toxicity."""
    docs = dataset(spark, folder, "documents")
    chain = fit_chain(
        docs,
        dataset(spark, folder, "labels"),
        build_seeded_categories(F.col("toxic") == 1),
    )
    return score_toxicity(docs, chain)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove spans of three lines or fifty words that occurred earlier in the corpus from each text."""
    return deduplicate_lines(dataset(spark, folder, "documents"))


QUERIES = {
    query.__name__: query
    for query in (
        quality_scores,
        embedding_neighbours,
        token_file_checksums,
        packed_pieces,
        language_model_scores,
        near_duplicates,
        document_licences,
        benchmark_leaks,
        toxicity_scores,
        deduplicated_lines,
    )
}

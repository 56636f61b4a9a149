"""Score documents with a context-tree weighting model of the corpus and a word-unigram baseline.

Counts are computed over all training text and stay distributed. Subtrees are weighted in parallel, and only the top
two levels, at most 65,535 nodes, are collected to the driver. The result is a probability table covering every n-gram
in the corpus.

The most frequent n-grams and words are broadcast and looked up during the text scan. The rest are resolved with a
join, so scores are exact at any model size and hot keys are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castledger.llm.batches import (
    sizes_to_offsets,
    cache_per_worker,
    lookup_indices,
    split_words,
    iter_text_chunks,
)
from castledger.llm.context_trees import (
    BITS_PER_BYTE,
    TreeLevel,
    compute_bit_probabilities,
    extract_byte_ngrams,
    build_leaf_level,
)
from castledger.llm.documents import select_id_and_text
from castledger.operators.joins import join_lookup, get_shuffle_partitions
from castledger.operators.rows import union_by_name
from castledger.operators.stages import frees_stages, materialize, stage

# Broadcast limits: number of n-grams, number of words, and word length in bytes.
BROADCAST_GRAMS = 1 << 20
BROADCAST_WORDS = 1 << 19
BROADCAST_WORD_BYTES = 40

# Each task weights whole subtrees below this depth. A subtree holds at most 256 ** (depth - 1) distinct n-grams.
_SUBTREE_DEPTH = 2
_MAX_DEPTH = 6
_SUBTREE_GROUPS_PER_PARTITION = 4
# End-of-text sentinel. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""
_SCAN_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_bytes bigint, n_known bigint, log_count double, "
    "log_probability double, rare_words array<string>, rare_grams array<bigint>"
)


@frees_stages
def score_documents(docs: DataFrame, held_out: Column, depth: int = 4) -> DataFrame:
    """Train on the rows that aren't ``held_out`` and score every row. ASCII letters are lowercased throughout.

    ``score`` is the log10 probability of the text's UTF-8 bytes and end marker, each conditioned on the preceding
    ``depth`` bytes, and ``bits_per_byte`` is the mean code length. ``base_score`` is the log10 probability of its
    ``n_tokens`` tokens (words split on ASCII whitespace, plus the end token) with add-one smoothing over the
    ``train_tokens``; ``n_known`` counts the tokens seen in training. The result also has ``doc_id`` and ``held_out``.

    Duplicate rows and rows with null ids are counted and returned. Null text is treated as empty, and a null
    ``held_out`` as false. Without training rows, each byte costs eight bits. Other columns are ignored, and empty
    input returns an empty result.
    """
    if not _SUBTREE_DEPTH <= depth <= _MAX_DEPTH:
        raise ValueError(f"depth must be from {_SUBTREE_DEPTH} to {_MAX_DEPTH}")
    texts = select_id_and_text(
        docs, F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    partial_counts = texts.mapInArrow(
        partial(_count_words_and_ngrams, depth),
        "gram bigint, word string, count bigint",
    )
    counts = stage(
        partial_counts.groupBy("gram", "word").agg(F.sum("count").alias("count")),
        tokens=F.sum(F.when(F.col("word").isNotNull(), F.col("count"))),
        distinct=F.count("word"),
    )
    words = counts.rows.dropna(subset="word").select(
        "word", "count", F.log10(F.col("count") + 1).alias("log_count")
    )
    ngrams = materialize(
        _with_ngram_probabilities(
            counts.rows.dropna(subset="gram").select("gram", "count"), depth
        )
    )

    train_tokens = counts.measures["tokens"] or 0
    log_total = math.log10(train_tokens + counts.measures["distinct"] + 1)
    return _aggregate_per_text(texts, words, ngrams, depth).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_count") - F.col("n_tokens") * log_total).alias("base_score"),
        F.col("log_probability").alias("score"),
        (-F.col("log_probability") / math.log10(2) / F.col("n_bytes")).alias(
            "bits_per_byte"
        ),
    )


def _with_ngram_probabilities(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add a ``log_probability`` column to a DataFrame of ``gram`` and training ``count``."""
    subtree_key = F.shiftright(
        "gram", BITS_PER_BYTE * (depth - _SUBTREE_DEPTH)
    ).bitwiseAND((1 << BITS_PER_BYTE * _SUBTREE_DEPTH) - 1)
    num_partitions = get_shuffle_partitions(ngrams)
    group_key = F.pmod(
        F.xxhash64(subtree_key), F.lit(_SUBTREE_GROUPS_PER_PARTITION * num_partitions)
    )
    subtrees = (
        ngrams.withColumn("group", group_key)
        .repartition(num_partitions, "group")
        .groupBy("group")
    )

    def aggregate_by_parent(part: pa.Table) -> pa.Table:
        parent_sums = (
            levels[-1].sums_by_parent() for levels in _iter_subtree_levels(part, depth)
        )
        names = ["node", "zeros", "ones", "log_children"]
        return pa.concat_tables(
            pa.table([nodes, *counts, log_probs], names)
            for nodes, counts, log_probs in parent_sums
        )

    partial_sums = subtrees.applyInArrow(
        aggregate_by_parent,
        "node bigint, zeros double, ones double, log_children double",
    )
    node_totals = (
        partial_sums.groupBy("node")
        .sum("zeros", "ones", "log_children")
        .toArrow()
        .sort_by("node")
    )
    nodes, zeros, ones, log_children = (
        column.to_numpy() for column in node_totals.columns
    )
    top_levels = TreeLevel.inner(
        _SUBTREE_DEPTH - 1, nodes, np.stack([zeros, ones]), log_children
    ).and_above(0)

    def compute_log_probabilities(part: pa.Table) -> pa.Table:
        ngram_keys = part["gram"].to_numpy()
        levels_by_bit = enumerate(_iter_subtree_levels(part, depth))
        log_probs = sum(
            np.log10(
                compute_bit_probabilities(ngram_keys, bit_index, levels + top_levels)
            )
            for bit_index, levels in levels_by_bit
        )
        return pa.table(
            {"gram": ngram_keys, "count": part["count"], "log_probability": log_probs}
        )

    return subtrees.applyInArrow(
        compute_log_probabilities, "gram bigint, count bigint, log_probability double"
    )


def _iter_subtree_levels(part: pa.Table, depth: int) -> Iterator[list[TreeLevel]]:
    ngrams = part["gram"].to_numpy()
    counts = part["count"].to_numpy()
    return (
        build_leaf_level(ngrams, counts, depth, bit_index).and_above(_SUBTREE_DEPTH)
        for bit_index in range(BITS_PER_BYTE)
    )


def _aggregate_per_text(
    texts: DataFrame, words: DataFrame, ngrams: DataFrame, depth: int
) -> DataFrame:
    """Return each text's token and byte counts and its ``n_known``, ``log_count`` and ``log_probability`` totals."""
    short_words = words.where(F.octet_length("word") <= BROADCAST_WORD_BYTES)
    frequent_tables = _collect_most_frequent(
        short_words, BROADCAST_WORDS
    ), _collect_most_frequent(ngrams, BROADCAST_GRAMS)
    scan = partial(
        _scan_texts,
        cache_per_worker(texts.sparkSession, _FrequentEntries, *frequent_tables),
        depth,
    )
    scanned = materialize(
        texts.mapInArrow(scan, _SCAN_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    def join_rare_entries(join_key: str, lookup_df: DataFrame) -> DataFrame:
        rare_entries = scanned.select(
            "row", F.posexplode(f"rare_{join_key}s").alias("place", join_key)
        )
        return join_lookup(rare_entries, lookup_df.drop("count"), join_key).drop(
            join_key, "place"
        )

    sum_columns = ["n_known", "log_count", "log_probability"]
    rare_matches = union_by_name(
        [
            join_rare_entries("word", words.withColumn("n_known", F.lit(1))),
            join_rare_entries("gram", ngrams),
        ]
    )
    rare_totals = rare_matches.groupBy("row").agg(
        *[F.sum(name).alias(f"rare_{name}") for name in sum_columns]
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0)) for name in sum_columns
    }
    return scanned.join(rare_totals, "row", "left").withColumns(totals)


def _collect_most_frequent(entries: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` entries with the highest ``count``, using a histogram to avoid a global sort."""
    count_bucket = F.floor(4 * F.log2(F.col("count") + 1))
    histogram = sorted(entries.groupBy(count_bucket).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    cutoff_bucket = next(
        (
            bucket
            for (bucket, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        -1,
    )
    return entries.where(count_bucket > cutoff_bucket).drop("count").toArrow()


class _FrequentEntries:
    """Lookup tables for the broadcast words and n-grams. Index -1 marks a missing entry and maps to zero."""

    def __init__(self, words: pa.Table, ngrams: pa.Table) -> None:
        self.words = words["word"].combine_chunks()
        self.log_counts = np.append(words["log_count"].to_numpy(), 0.0)
        self.grams = pd.Index(ngrams["gram"].to_numpy())
        self.log_probabilities = np.append(ngrams["log_probability"].to_numpy(), 0.0)
        self.end = pc.index(self.words, _END_TOKEN).as_py()


def _count_words_and_ngrams(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield training counts per chunk. Held-out n-grams are emitted with a zero count so they get a probability."""
    for chunk in iter_text_chunks(batches):
        texts = pc.ascii_lower(chunk["text"])
        is_train = ~chunk["held_out"].to_numpy(zero_copy_only=False)
        ngrams, sizes = extract_byte_ngrams(texts, depth)
        flagged_ngrams, counts = np.unique(
            ngrams << 1 | np.repeat(is_train, sizes), return_counts=True
        )
        counts *= flagged_ngrams & 1
        yield pa.record_batch(
            {
                "gram": flagged_ngrams >> 1,
                "word": pa.nulls(len(counts), pa.string()),
                "count": counts,
            }
        )
        if is_train.any():
            words = split_words(texts.filter(is_train))
            vocabulary = pa.concat_arrays(
                [words.vocabulary.cast(pa.string()), pa.array([_END_TOKEN])]
            )
            counts = np.append(np.bincount(words.codes), is_train.sum())
            yield pa.record_batch(
                {
                    "gram": pa.nulls(len(counts), pa.int64()),
                    "word": vocabulary,
                    "count": counts,
                }
            )


def _scan_texts(
    entries: Callable[[], _FrequentEntries],
    depth: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the scores of each text's frequent words and n-grams, and list the rare ones for a later join."""
    for chunk in iter_text_chunks(batches):
        frequent = entries()
        texts = pc.ascii_lower(chunk["text"])
        words = split_words(texts)
        vocabulary = pa.concat_arrays(
            [words.vocabulary.cast(pa.string()), pa.array([_END_TOKEN])]
        )
        tokens = np.insert(
            words.codes, np.cumsum(words.per_text), len(words.vocabulary)
        )
        token_indices = np.append(
            lookup_indices(frequent.words, words.vocabulary), frequent.end
        )[tokens]
        log_counts, rare_token_positions, token_offsets = _sum_and_list_unmatched(
            frequent.log_counts, token_indices, words.per_text + 1
        )
        ngrams, sizes = extract_byte_ngrams(texts, depth)
        log_probs, rare_ngram_positions, ngram_offsets = _sum_and_list_unmatched(
            frequent.log_probabilities, frequent.grams.get_indexer(ngrams), sizes
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_tokens": words.per_text + 1,
                "n_bytes": sizes,
                "n_known": words.per_text + 1 - np.diff(token_offsets),
                "log_count": log_counts,
                "log_probability": log_probs,
                "rare_words": pa.ListArray.from_arrays(
                    token_offsets, vocabulary.take(tokens[rare_token_positions])
                ),
                "rare_grams": pa.ListArray.from_arrays(
                    ngram_offsets, ngrams[rare_ngram_positions]
                ),
            }
        )


def _sum_and_list_unmatched(
    values: np.ndarray, indices: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """For texts of ``sizes`` items, return per-text value sums, unmatched item positions, and offsets into those."""
    offsets = sizes_to_offsets(sizes)
    unmatched = np.flatnonzero(indices < 0)
    return (
        np.add.reduceat(values[indices], offsets[:-1]),
        unmatched,
        unmatched.searchsorted(offsets),
    )

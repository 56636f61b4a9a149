"""Detect benchmark contamination in training documents.

Each document is split into overlapping passages, and each passage is run as a BM25 query against an index of the
benchmark items. Retrieved candidates are then verified by measuring the word n-gram overlap of their question and
answer with the text around the passage. Matching ignores case, punctuation and whitespace.

The index is broadcast, so the documents are never shuffled. A benchmark too large for one broadcast is sharded, and
the documents are scanned once per shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from castledger.llm.batches import (
    sizes_to_offsets,
    cache_per_worker,
    lookup_indices,
    split_terms,
    get_text_slices,
)
from castledger.llm.documents import nest_documents, sanitize_text, unnest_documents
from castledger.llm.wand import BlockMaxIndex
from castledger.operators.stages import stage

# Approximate total size of the items in one broadcast index, in bytes.
INDEX_BYTES = 8 << 20
# Stride between passages, in words. Passages span two strides, so an entry of up to one stride fits entirely in one.
WINDOW_STRIDE = 64
# Minimum number of words for a question or an answer to identify its item on its own.
MIN_DISTINCTIVE_WORDS = 13

_LEAK_TYPE = pa.struct(
    {
        "overlap": pa.float64(),
        "item_id": pa.int64(),
        "bm25_share": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "first_word": pa.int64(),
        "end_word": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakMatchConfig:
    """Thresholds for flagging a benchmark item as leaked.

    An index entry is a question, an answer, both combined if either is short, or a chunk of them if they are long.
    A passage must contain at least ``min_share`` of the entry's BM25 weight, and at least ``min_overlap`` of the
    entry's words must be covered by matching n-grams of ``run_words`` words.
    """

    min_share: float = 0.4
    min_overlap: float = 0.5
    run_words: int = 4

    def __post_init__(self) -> None:
        if not (
            0.01 <= self.min_share <= 1
            and 0 < self.min_overlap <= 1
            and self.run_words >= 1
        ):
            raise ValueError(
                f"shares must be from 0.01 to 1, and runs at least one word long: {self}"
            )


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into question and answer. The last sentence is the answer, unless it is the only one."""
    question = F.regexp_extract("text", r"(?s)^(.*[.?!])\s+\S", 1)
    with_question = benchmark.select(
        "item_id",
        "text",
        F.coalesce(F.nullif(question, F.lit("")), "text").alias("question"),
    )
    return with_question.select(
        "item_id",
        "question",
        F.substr("text", F.length("question") + 1).alias("answer"),
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, matching: LeakMatchConfig = LeakMatchConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, the maximum ``overlap`` and all ``leaks`` for each document row.

    ``items`` has the columns ``item_id, question, answer``. Each leak contains the ``overlap`` of its best entry,
    ``item_id``, ``bm25_share``, ``question_overlap`` and ``answer_overlap`` (null for a part with no words), and the
    term offsets ``first_word`` and ``end_word`` (exclusive). Leaks are sorted by overlap and id, descending.

    Null texts are treated as empty; neither they nor items with no words match anything. Items are deduplicated.
    Duplicate documents and null ids get no special handling, and other columns are ignored. Empty ``docs`` returns
    no rows, and empty ``items`` produces no leaks.
    """
    rows = _with_leaks(docs.select("doc_id", "text"), items, matching)
    return rows.select(
        F.col("document.doc_id").cast("bigint").alias("doc_id"),
        (F.size("leaks") > 0).alias("contaminated"),
        F.coalesce(F.array_max("leaks.overlap"), F.lit(0.0)).alias("overlap"),
        F.sort_array("leaks", asc=False).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, matching: LeakMatchConfig = LeakMatchConfig()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags, preserving all input columns regardless of their names."""
    return unnest_documents(
        _with_leaks(docs, items, matching).where(F.size("leaks") == 0)
    )


def _with_leaks(
    docs: DataFrame, items: DataFrame, matching: LeakMatchConfig
) -> DataFrame:
    """Return each nested ``document`` with its ``leaks``. Tasks load only one shard's index at a time."""
    rows = nest_documents(docs).select(
        "document", F.array().cast(from_arrow_type(pa.list_(_LEAK_TYPE))).alias("leaks")
    )
    current_stage = None
    for shard_id, shard in enumerate(_iter_benchmark_shards(items)):
        if shard_id:
            previous_stage = current_stage
            current_stage = stage(rows)
            rows = current_stage.rows
            if previous_stage:
                previous_stage.discard()
        get_index = cache_per_worker(
            docs.sparkSession, partial(_BenchmarkIndex, matching=matching), shard
        )
        rows = rows.withColumn(
            "leaks",
            F.concat(
                "leaks", _detect_text_leaks(sanitize_text("document.text"), get_index)
            ),
        )
    return rows


def _iter_benchmark_shards(items: DataFrame) -> Iterator[pa.Table]:
    """Deduplicate the items and yield them in hash-partitioned shards of about ``INDEX_BYTES``."""
    text_cols = [sanitize_text(name).alias(name) for name in ("question", "answer")]
    distinct_items = items.select(
        F.col("item_id").cast("bigint"), *text_cols
    ).distinct()
    total_bytes = (
        distinct_items.agg(
            F.sum(F.octet_length("question") + F.octet_length("answer") + 8)
        ).first()[0]
        or 0
    )
    num_shards = math.ceil(total_bytes / INDEX_BYTES)
    for shard_id in range(num_shards):
        yield distinct_items.where(
            F.pmod(F.xxhash64(*distinct_items.columns), F.lit(num_shards)) == shard_id
        ).toArrow()


def _detect_text_leaks(
    text: Column, get_index: Callable[[], _BenchmarkIndex]
) -> Column:
    def scan_batch(texts: pa.Array) -> pa.Array:
        leaks_per_text = [
            leaks
            for text_slice in get_text_slices(texts)
            for leaks in get_index().leaks(texts[text_slice])
        ]
        return pa.array(leaks_per_text, pa.list_(_LEAK_TYPE))

    return F.arrow_udf(scan_batch, from_arrow_type(pa.list_(_LEAK_TYPE)))(text)


class _BenchmarkIndex:
    """Tokenized benchmark items and a BM25 index over their entries."""

    def __init__(self, items: pa.Table, matching: LeakMatchConfig) -> None:
        self._item_ids = items["item_id"].to_pylist()
        self._matching = matching
        qa_pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
        terms = split_terms(
            pa.array([text for pair in qa_pairs for text in pair], pa.string())
        )
        self._vocabulary = terms.vocabulary
        self._terms = terms.codes
        self._sizes = terms.per_text.reshape(-1, 2)
        self._starts = sizes_to_offsets(self._sizes.sum(axis=1))
        self._entries = [
            (item_idx, *span)
            for item_idx, sizes in enumerate(self._sizes.tolist())
            for span in _get_entry_spans(*sizes)
        ]
        entry_indices = np.repeat(
            np.arange(len(self._entries)),
            [stop - start for _, start, stop in self._entries],
        )
        self._index = (
            BlockMaxIndex(entry_indices, self._terms, matching.min_share)
            if self._entries
            else None
        )

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the verified leaks for each text, keeping the highest-overlap match per item."""
        best_leaks = [{} for _ in range(len(texts))]
        if self._index is not None:
            words = split_terms(texts)
            term_ids = lookup_indices(self._vocabulary, words.vocabulary)[words.codes]
            offsets = sizes_to_offsets(words.per_text)
            for row, start, entry_idx, share in self._retrieve(
                term_ids, words.rows, offsets
            ):
                item_idx = self._entries[entry_idx][0]
                leak = self._verify(
                    term_ids[offsets[row] : offsets[row + 1]], start, entry_idx, share
                )
                if leak and (
                    item_idx not in best_leaks[row]
                    or leak[:3] > best_leaks[row][item_idx][:3]
                ):
                    best_leaks[row][item_idx] = leak
        return [list(leaks.values()) for leaks in best_leaks]

    def _retrieve(
        self, term_ids: np.ndarray, rows: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Query the index with every passage, yielding (text row, passage word offset, entry index, score) per hit."""
        passage_counts = np.maximum(1, (np.diff(offsets) - 1) // WINDOW_STRIDE)
        passage_offsets = sizes_to_offsets(passage_counts)
        in_vocab_positions = np.flatnonzero(term_ids >= 0)
        rows = rows[in_vocab_positions]
        stride_indices = (in_vocab_positions - offsets[rows]) // WINDOW_STRIDE
        passages = np.stack(
            [
                np.maximum(stride_indices - 1, 0),
                np.minimum(stride_indices, passage_counts[rows] - 1),
            ]
        )
        for passage, entry_idx, share in self._index.search(
            passage_offsets[rows] + passages, term_ids[in_vocab_positions]
        ):
            row = int(passage_offsets.searchsorted(passage, side="right")) - 1
            yield row, int(
                passage - passage_offsets[row]
            ) * WINDOW_STRIDE, entry_idx, share

    def _verify(
        self, text: np.ndarray, start: int, entry_idx: int, share: float
    ) -> tuple | None:
        """Return a leak if the entry meets ``min_overlap`` in the passage, extended by the item's length on each side."""
        item_idx, entry_start, entry_stop = self._entries[entry_idx]
        item_terms = self._terms[
            self._starts[item_idx] : self._starts[item_idx + 1]
        ].tolist()
        context_start = max(0, start - len(item_terms))
        context = text[
            context_start : start + 2 * WINDOW_STRIDE + len(item_terms)
        ].tolist()
        qa_terms = (
            item_terms[: self._sizes[item_idx, 0]],
            item_terms[self._sizes[item_idx, 0] :],
        )
        masks, qa_bounds = zip(
            *(
                _match_word_runs(terms, context, self._matching.run_words)
                for terms in qa_terms
            )
        )
        overlap = np.concatenate(masks)[entry_start:entry_stop].mean()
        if overlap < self._matching.min_overlap:
            return None
        qa_overlaps = [mask.mean() if len(mask) else None for mask in masks]
        bounds = qa_bounds[0] + qa_bounds[1]
        return (
            overlap,
            self._item_ids[item_idx],
            round(share, 6),
            *qa_overlaps,
            context_start + min(bounds),
            context_start + max(bounds),
        )


def _get_entry_spans(question_words: int, answer_words: int) -> list[tuple[int, int]]:
    """Return an item's index entries as word ranges covering its question followed by its answer."""
    index_separately = min(question_words, answer_words) >= MIN_DISTINCTIVE_WORDS
    boundaries = [
        0,
        *[question_words] * index_separately,
        question_words + answer_words,
    ]
    split_points = (
        np.linspace(start, stop, math.ceil((stop - start) / WINDOW_STRIDE) + 1)
        for start, stop in pairwise(boundaries)
    )
    return [
        span
        for points in split_points
        for span in pairwise(points.astype(int).tolist())
    ]


def _match_word_runs(
    wanted: list[int], text: list[int], ngram_size: int
) -> tuple[np.ndarray, list[int]]:
    """Return a mask of the ``wanted`` words covered by shared n-grams, and their start and end offsets in ``text``."""
    n = min(ngram_size, len(wanted))
    ngram_starts = {
        ngram: start
        for start, ngram in enumerate(zip(*(text[offset:] for offset in range(n))))
    }
    covered, bounds = np.zeros(len(wanted), bool), []
    for start, ngram in enumerate(zip(*(wanted[offset:] for offset in range(n)))):
        if ngram in ngram_starts:
            covered[start : start + n] = True
            bounds += [ngram_starts[ngram], ngram_starts[ngram] + n]
    return covered, bounds

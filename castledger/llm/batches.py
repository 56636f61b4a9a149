"""Python worker helpers: size-bounded chunking of Arrow batches, word tokenization and per-worker caching."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

State = TypeVar("State")

# Approximate amount of text a task processes at a time. A longer document gets its own chunk.
CHUNK_BYTES = 2 << 20

_BYTES = np.arange(256, dtype=np.uint8)
_PUNCTUATION_AS_SPACE = np.where(
    [byte > 127 or chr(byte).isalnum() for byte in range(256)], _BYTES, ord(" ")
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_CJK_CHAR_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into contiguous slices whose total size, excluding the first item, is below ``limit``."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
        if stop > start
    ]


def get_text_slices(texts: pa.Array) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks bounded by the byte size of the ``text`` column."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in get_text_slices(batch["text"]))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must have no nulls."""
    binary = values.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value for each range of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lookup_indices(known: pa.Array, distinct: pa.Array) -> np.ndarray:
    """Return the index in ``known`` of each ``distinct`` value, or -1 if absent. Only the shorter array is hashed."""
    distinct = distinct.cast(known.type)
    if len(known) <= len(distinct):
        return pc.index_in(distinct, known).fill_null(-1).to_numpy().astype(np.int64)
    reverse_indices = pc.index_in(known, distinct).fill_null(-1).to_numpy()
    matched = np.flatnonzero(reverse_indices >= 0)
    indices = np.full(len(distinct), -1)
    indices[reverse_indices[matched]] = matched
    return indices


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order, each with its ``vocabulary`` code and source row index."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    per_text: np.ndarray

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum the word weights for each text, given one weight per vocabulary entry."""
        return np.bincount(self.rows, weights[self.codes], len(self.per_text))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalizing the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    # Leading or trailing whitespace produces empty words. Prepend one so they all get dictionary code 0.
    encoded = (
        pa.chunked_array([pa.array([""], texts.type), word_lists.flatten()])
        .dictionary_encode()
        .combine_chunks()
    )
    codes = encoded.indices.to_numpy()[1:] - 1
    rows = pc.list_parent_indices(word_lists).to_numpy()[codes >= 0]
    return Words(
        encoded.dictionary[1:],
        codes[codes >= 0],
        rows,
        np.bincount(rows, minlength=len(texts)),
    )


def split_terms(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase alphanumeric terms. Each Han, Hiragana or Katakana character is its own term."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
    )
    data, offsets = get_bytes_and_offsets(
        pc.replace_substring_regex(normalized, _CJK_CHAR_PATTERN, r" \1 ")
    )
    return split_words(
        to_binary_array(_PUNCTUATION_AS_SPACE[data], offsets).view(pa.string())
    )


def cache_per_worker(
    spark: SparkSession, build: Callable[..., State], *arguments: object
) -> Callable[[], State]:
    """Return a getter for use in tasks that computes ``build(*arguments)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size. A worker caches the result for as long
    as its tasks use the getter.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get_state() -> State:
        cache = broadcast.value
        if "state" not in cache:
            cache["state"] = build(*cache["arguments"])
        return cache["state"]

    return get_state

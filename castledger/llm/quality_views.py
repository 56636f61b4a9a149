"""Feature extraction for the two page views used by the quality classifiers.

The *content* view contains character and word frequencies, normalised by text length. The *metadata* view contains
only what a crawl index records: the page's tags, such as source and language, and its size in bytes, words and
lines.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from castledger.llm.batches import (
    Words,
    get_bytes_and_offsets,
    sizes_to_offsets,
    split_words,
)

_SYMBOLS = "".join(char for char in string.punctuation if char not in ".,")
_CHARACTER_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    _SYMBOLS,
    *string.punctuation,
]
_CHARACTER_CLASS_MASKS = np.array(
    [
        [byte > 127, *(chr(byte) in char_class for char_class in _CHARACTER_CLASSES)]
        for byte in range(256)
    ]
)
_WORD_BUCKETS = 16
_NUM_WORD_SHAPES = 2
_NUM_REPETITION_FEATURES = 4
# Smoothing term added to the denominator of word frequencies, which are noisy for short texts.
_PRIOR_WORDS = 8
_TAG_BUCKETS = 64
_NUM_SIZE_FEATURES = 4

NUM_CONTENT_FEATURES = (
    _CHARACTER_CLASS_MASKS.shape[1]
    + _WORD_BUCKETS
    + _NUM_WORD_SHAPES
    + _NUM_REPETITION_FEATURES
)
NUM_METADATA_FEATURES = _TAG_BUCKETS + 2 * _NUM_SIZE_FEATURES
# Column range of each view in the feature matrix returned by ``extract_page_features``.
VIEWS = {
    "content": slice(0, NUM_CONTENT_FEATURES),
    "metadata": slice(
        NUM_CONTENT_FEATURES, NUM_CONTENT_FEATURES + NUM_METADATA_FEATURES
    ),
}


def hash_tags_to_buckets(columns: Sequence[str]) -> Column:
    """Hash each tag column's value to a bucket index. Null is treated as a regular value."""
    buckets = [
        F.pmod(F.xxhash64(F.lit(name), F.col(name).cast("string")), F.lit(_TAG_BUCKETS))
        for name in columns
    ]
    return F.array(*buckets).cast("array<int>")


def extract_page_features(
    texts: pa.Array, tag_buckets: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix covering both views, one row per page, and a mask of the pages that contain words."""
    text_bytes, offsets = get_bytes_and_offsets(texts)
    byte_counts = np.stack(
        [
            np.bincount(text_bytes[start:stop], minlength=256)
            for start, stop in pairwise(offsets)
        ]
    )
    words = split_words(texts)
    n_bytes = np.diff(offsets)
    char_frequencies = (
        byte_counts
        @ _CHARACTER_CLASS_MASKS.astype(np.int64)
        / np.maximum(n_bytes, 1)[:, None]
    )
    word_frequencies = (
        np.column_stack([_count_word_features(words), _count_repetitions(words)])
        / (words.per_text + _PRIOR_WORDS)[:, None]
    )
    metadata = _build_metadata_features(
        tag_buckets, n_bytes, words.per_text, byte_counts[:, ord("\n")] + 1
    )
    return (
        np.column_stack(
            [np.sqrt(char_frequencies), np.sqrt(word_frequencies), metadata]
        ).astype(np.float32),
        words.per_text > 0,
    )


def _count_word_features(words: Words) -> np.ndarray:
    """Count each text's words per hash bucket, along with its uppercase and title-case words."""
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    buckets = np.fromiter(map(zlib.crc32, word_bytes), np.int64) % _WORD_BUCKETS
    flat_indices = words.rows * _WORD_BUCKETS + buckets[words.codes]
    bucket_counts = np.bincount(
        flat_indices, minlength=len(words.per_text) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    case_masks = (
        predicate(words.vocabulary).to_numpy(zero_copy_only=False)
        for predicate in (pc.utf8_is_upper, pc.utf8_is_title)
    )
    return np.column_stack([bucket_counts, *map(words.total, case_masks)])


def _count_repetitions(words: Words) -> np.ndarray:
    """Count each text's consecutive word repeats, all word repeats, top-word repeats and bigram repeats."""
    num_texts = len(words.per_text)
    vocab_size = max(1, len(words.vocabulary))
    unigram_keys = words.rows * vocab_size + words.codes
    is_same_text = words.rows[1:] == words.rows[:-1]
    consecutive_repeats = np.bincount(
        words.rows[1:][unigram_keys[1:] == unigram_keys[:-1]], minlength=num_texts
    )
    unique_keys, counts = np.unique(unigram_keys, return_counts=True)
    top_word_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_repeats, unique_keys // vocab_size, counts - 1)
    bigram_keys = np.sort(
        (unigram_keys[:-1] * vocab_size + words.codes[1:])[is_same_text]
    )
    bigram_repeats = np.bincount(
        bigram_keys[1:][bigram_keys[1:] == bigram_keys[:-1]] // vocab_size**2,
        minlength=num_texts,
    )
    return np.column_stack(
        [
            consecutive_repeats,
            np.bincount(unique_keys // vocab_size, counts - 1, num_texts),
            top_word_repeats,
            bigram_repeats,
        ]
    )


def _build_metadata_features(
    tag_buckets: pa.ListArray,
    n_bytes: np.ndarray,
    n_words: np.ndarray,
    n_lines: np.ndarray,
) -> np.ndarray:
    multi_hot_tags = np.zeros((len(tag_buckets), _TAG_BUCKETS))
    multi_hot_tags[
        np.repeat(
            np.arange(len(tag_buckets)), pc.list_value_length(tag_buckets).to_numpy()
        ),
        tag_buckets.flatten().to_numpy(),
    ] = 1
    log_sizes = np.log1p(
        np.column_stack(
            [n_bytes, n_lines, n_words / n_lines, n_bytes / np.maximum(n_words, 1)]
        )
    )
    return np.column_stack([multi_hot_tags, log_sizes, log_sizes**2])


def to_feature_lists(features: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.full(len(features), features.shape[1])), features.ravel()
    )

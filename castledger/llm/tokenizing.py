"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from castledger.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    sizes_to_offsets,
    cache_per_worker,
    lookup_indices,
    split_words,
)

# Operators output token ids as binary values of packed little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Per-worker cache limits: number of pieces and bytes per piece. Uncached pieces are re-encoded each time.
REMEMBERED_PIECES = 1_500_000
MAX_CACHED_PIECE_BYTES = 40

_ENCODE_BATCH_SIZE = 10_000
# Latin-1 and Russian letters, which have simple lowercase mappings and are unchanged by normalisation.
_PLAIN_LETTERS_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"
# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CODEPOINT = [
    0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
    for byte in range(256)
]
_PROBE_TEXT = (
    " It's  a\tTest, isn't it'\nof 12\x0bkinds?!\x0cof\r\nWHITE space... ÉtÉ. (a-b) "
    + " ".join(
        f"{char} A{char} A{char}z{char}." for char in map(chr, range(0x21, 0x460))
    )
)


class Encoder:
    """Encodes texts without truncating them or adding special tokens.

    If the tokenizer ignores case and whitespace and splits letters from punctuation, a text's ids are the
    concatenated ids of its pieces (pre-tokens). Each distinct piece is then encoded only once, and pieces of plain
    letters are passed directly to the tokenizer's model, which is many times faster. A probe text checks whether the
    tokenizer supports this fast path. If it doesn't, texts are passed to the tokenizer unchanged.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._pieces = pa.array([], pa.string())
        self._piece_ids = _to_id_list_array([])
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_texts = pa.array(
            [
                _PROBE_TEXT,
                *(f"{token} a{token}z {token.upper()}" for token in added_tokens),
            ]
        )
        self.works_by_piece = np.array_equal(
            self._encode_by_piece(probe_texts)[0],
            self._encode_each(probe_texts).flatten(),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if self.works_by_piece:
            return self._encode_by_piece(texts)
        ids = self._encode_each(texts)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def _encode_by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        pieces = _split_trailing_punctuation(words.vocabulary).dictionary_encode()
        piece_ids = self._recall_or_encode(pieces.dictionary).take(pieces.indices)
        ids = pa.ListArray.from_arrays(
            piece_ids.offsets.to_numpy()[::2], piece_ids.values
        ).take(words.codes)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            sizes_to_offsets(words.per_text)
        ].astype(np.int64)

    def _recall_or_encode(self, distinct: pa.Array) -> pa.ListArray:
        cache_indices = lookup_indices(self._pieces, distinct)
        cached_ids = self._piece_ids.take(cache_indices[cache_indices >= 0])
        new_pieces = distinct.filter(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            new_pieces, _PLAIN_LETTERS_PATTERN
        ).to_numpy(zero_copy_only=False)
        new_ids = _merge_by_mask(
            is_plain,
            self._encode_letters(new_pieces.filter(is_plain)),
            self._encode_each(new_pieces.filter(~is_plain)),
        )
        if len(self._pieces) + len(new_pieces) <= REMEMBERED_PIECES:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_pieces), MAX_CACHED_PIECE_BYTES
            )
            self._pieces = pa.concat_arrays(
                [self._pieces, new_pieces.filter(is_cacheable)]
            )
            self._piece_ids = pa.concat_arrays(
                [self._piece_ids, new_ids.filter(is_cacheable)]
            )
        return _merge_by_mask(cache_indices >= 0, cached_ids, new_ids)

    def _encode_letters(self, pieces: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        content, offsets = get_bytes_and_offsets(pieces)
        byte_level_text = (
            np.array(_BYTE_TO_CODEPOINT, "<u2")[content].tobytes().decode("utf-16-le")
        )
        byte_level_pieces = (
            byte_level_text[start:stop] for start, stop in pairwise(offsets.tolist())
        )
        return _to_id_list_array(
            [token.id for token in tokenize(piece)] for piece in byte_level_pieces
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        batches = (
            texts[start : start + _ENCODE_BATCH_SIZE].to_pylist()
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return _to_id_list_array(
            encoding.ids for encodings in encoded_batches for encoding in encodings
        )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two pieces: its lowercased plain letters and its trailing punctuation.

    A word that doesn't fit this pattern is returned unchanged, followed by an empty piece.
    """
    stripped_words = pc.ascii_rtrim(words, string.punctuation)
    is_plain = pc.match_substring_regex(stripped_words, _PLAIN_LETTERS_PATTERN)
    content, offsets = get_bytes_and_offsets(
        pc.if_else(is_plain, pc.utf8_lower(words), words)
    )
    piece_offsets = np.repeat(offsets, 2)[:-1]
    piece_offsets[1::2] += pc.if_else(
        is_plain, pc.binary_length(stripped_words), pc.binary_length(words)
    ).to_numpy()
    return to_binary_array(content, piece_offsets).view(pa.string())


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    ids, offsets = array("I"), array("i", [0])
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(
        np.array(offsets, np.int32), np.array(ids, np.uint32)
    )


def _merge_by_mask(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Interleave two arrays, preserving the order of each and taking from ``true_values`` where ``mask`` is true."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Return a function that tasks call to get their worker's cached encoder. The file is read on the driver."""
    return cache_per_worker(
        spark, Encoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )


def append_end_marker(
    values: np.ndarray, offsets: np.ndarray, end_marker: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_marker`` to each range of ``values`` and return the updated values and offsets."""
    return np.insert(values, offsets[1:], end_marker), offsets + np.arange(len(offsets))

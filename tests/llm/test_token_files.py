"""Tests for encoding against the reference tokenizer, and round-trip tests for the rANS codec and token files."""

import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from castledger.llm import queries, tokenizing
from castledger.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_blocks,
    encode_blocks,
)
from castledger.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.comparing import as_multiset
from tests.llm.corpora import (
    TextGenerator,
    make_documents,
    decode_token_ids,
    edge_case_rows,
)

EOS_ID = 1
EDGE_CASE_FRAGMENTS = [*"aStÉéİΣяß\u0301'.!<|  \n", "'ll", "<|endoftext|>"]
TOKEN_ID_LISTS = st.lists(
    st.sampled_from([0, 1, 7]) | st.integers(0, 200_000), min_size=1
)


@pytest.mark.parametrize("remembered", [0, 4000, 10**6])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_regardless_of_cache_size(
    name, remembered, monkeypatch
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", remembered)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    encoder = tokenizing.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.works_by_piece == name.startswith("word")
    texts = [text or "" for _, text in edge_case_rows()]
    for batch in (texts[:1], texts[:4], texts[3:], texts[::-1]):
        ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return tokenizing.Encoder(Path(tokenizer_file).read_text())


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.characters(codec="utf-8") | st.sampled_from(EDGE_CASE_FRAGMENTS)))
def test_encoder_matches_tokenizer_on_arbitrary_text(encoder, encode, fragments):
    assert encoder.encode(pa.array(["".join(fragments)]))[0].tolist() == encode(
        "".join(fragments)
    )


@settings(max_examples=60, deadline=None, database=None)
@given(TOKEN_ID_LISTS, st.integers(1, 40), st.integers(1, 500))
def test_blocks_round_trip_together_and_individually(ids, repeats, block_length):
    ids = np.array(ids * repeats, np.uint32)
    freq_table = FrequencyTable.from_bytes(FrequencyTable.of(ids).to_bytes())
    blocks = encode_blocks(ids, freq_table, block_length)
    assert decode_blocks(blocks, freq_table).tolist() == ids.tolist()
    assert [
        token_id for block in blocks for token_id in decode_blocks([block], freq_table)
    ] == ids.tolist()


def test_encoded_size_is_within_three_percent_of_entropy():
    ids = (np.random.default_rng(0).zipf(1.3, 400_000) % 5000).astype(np.uint32)
    counts = np.unique(ids, return_counts=True)[1]
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    blocks = encode_blocks(ids, FrequencyTable.of(ids), 1 << 15)
    assert (
        entropy_bytes
        < sum(len(block.words) + len(block.states) for block in blocks)
        < 1.03 * entropy_bytes
    )


@pytest.mark.parametrize("field", ["words", "states"])
def test_corrupt_block_is_detected_and_does_not_affect_other_blocks(field):
    ids = np.random.default_rng(1).integers(0, 300, 3 * 1024).astype(np.uint32)
    freq_table = FrequencyTable.of(ids)
    first, second, third = encode_blocks(ids, freq_table, 1024)
    original = getattr(second, field)
    corrupt_block = second._replace(
        **{field: original[:1] + bytes([original[1] ^ 0x40]) + original[2:]}
    )
    with pytest.raises(CorruptBlockError, match="block 1"):
        decode_blocks([first, corrupt_block, third], freq_table)
    assert decode_blocks([third], freq_table).tolist() == ids[2048:].tolist()


def test_token_files_preserve_order_and_support_range_reads(
    spark, tmp_path, tokenizer_file, encode, either_size, small_chunks
):
    generator = TextGenerator()
    rows = [
        (doc_id, generator.text()) for doc_id in generator.draw.sample(range(200), 60)
    ] + edge_case_rows()
    write_token_files(
        make_documents(spark, rows),
        str(tmp_path),
        tokenizer_file,
        EOS_ID,
        segment_tokens=2000,
        block_tokens=300,
    )
    stored = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    assert as_multiset(
        [(row.doc_id, *decode_token_ids(row.ids)) for row in stored]
    ) == as_multiset([(i, *encode(text), EOS_ID) for i, text in rows])
    assert [row.doc_id for row in stored] == sorted(
        i for i, _ in rows if i is not None
    ) + [None, None]
    assert [row.start for row in stored] == list(
        accumulate((row.n_tokens for row in stored[:-1]), initial=0)
    )

    corpus = [token_id for row in stored for token_id in decode_token_ids(row.ids)]
    for start, stop in [(1234, 9876), (len(corpus) - 5, len(corpus) + 5), (7, 7)]:
        chunks = sorted(read_token_range(spark, str(tmp_path), start, stop).collect())
        assert [
            token_id for chunk in chunks for token_id in decode_token_ids(chunk.ids)
        ] == corpus[start:stop]


def test_handles_empty_input_and_rejects_existing_output(
    spark, tmp_path, tokenizer_file
):
    write_token_files(make_documents(spark, []), str(tmp_path), tokenizer_file, EOS_ID)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert read_token_range(spark, str(tmp_path), 0, 10).collect() == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(
            make_documents(spark, [(1, "a")]), str(tmp_path), tokenizer_file, EOS_ID
        )


def test_checksums_match_reference_for_sample_corpus(spark, small_snapshot, encode):
    expected, start = [], 0
    for row in sorted(queries.dataset(spark, small_snapshot, "documents").collect()):
        ids = np.array([*encode(row.text), EOS_ID], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert as_multiset(
        queries.token_file_checksums(spark, small_snapshot)
    ) == as_multiset(expected)

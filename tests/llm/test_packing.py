"""Test that sequence packing emits every token exactly once and respects all sequence limits."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from castledger.llm import packing, queries
from castledger.llm.packing import (
    SequenceLimits,
    build_document_examples,
    pack_bins_by_dot_product,
    build_instruction_examples,
    pack_examples,
)
from tests.comparing import as_multiset
from tests.llm.corpora import (
    TextGenerator,
    make_documents,
    decode_token_ids,
    edge_case_rows,
    table,
)

EOS_ID = 1


def unpack_sequences(sequences, limits):
    """Validate the sequence layout and return a multiset of token IDs with their example, position and loss flag."""
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    tokens = []
    for row in sequences:
        token_ids, offset = decode_token_ids(row.ids), 0
        assert len(token_ids) == len(row.loss_mask) == limits.tokens
        assert (
            0 < len(row.pieces) <= limits.segments
            and sum(row.loss_mask) == row.n_loss_tokens <= limits.loss_tokens
        )
        for piece in row.pieces:
            assert piece.offset == offset and piece.length > 0
            positions = enumerate(range(offset, offset + piece.length), piece.start)
            tokens += [
                (
                    piece.doc_id,
                    piece.doc_tokens,
                    doc_pos,
                    token_ids[seq_pos],
                    row.loss_mask[seq_pos],
                )
                for doc_pos, seq_pos in positions
            ]
            offset += piece.length
        assert (
            offset == row.n_tokens
            and not any(token_ids[offset:])
            and not any(row.loss_mask[offset:])
        )
    return as_multiset(tokens)


def expected_tokens(doc_id, prompt_ids, response_ids):
    token_ids = [*prompt_ids, *response_ids, EOS_ID]
    return [
        (doc_id, len(token_ids), position, token_id, int(position >= len(prompt_ids)))
        for position, token_id in enumerate(token_ids)
    ]


def test_bin_packing_selects_items_by_dot_product_with_remaining_capacity():
    prompt_heavy = [50, 1, 5]
    answer_heavy = [50, 1, 45]
    item_sizes = np.array([prompt_heavy] * 4 + [answer_heavy] * 4)
    assert list(pack_bins_by_dot_product(item_sizes, np.array([100, 8, 50]))) == [
        [4, 0],
        [5, 1],
        [6, 2],
        [7, 3],
    ]


def test_packs_edge_case_documents_without_losing_tokens(
    spark, tokenizer_file, encode, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_PIECES", 50)
    limits = SequenceLimits(tokens=256, segments=3, loss_tokens=256)
    packed_df = pack_examples(
        build_document_examples(make_documents(spark, edge_case_rows())),
        tokenizer_file,
        EOS_ID,
        limits,
    )
    expected = [
        token
        for doc_id, text in edge_case_rows()
        for token in expected_tokens(doc_id, [], encode(text))
    ]
    assert unpack_sequences(packed_df.collect(), limits) == as_multiset(expected)


@pytest.mark.parametrize(
    ("limits", "slack"),
    # When all three limits are binding, greedy packing needs more slack over the per-limit lower bounds.
    [
        (SequenceLimits(256, 64, 256), 1.1),
        (SequenceLimits(256, 2, 256), 1.1),
        (SequenceLimits(256, 64, 60), 1.1),
        (SequenceLimits(256, 4, 130), 4 / 3),
    ],
)
def test_instruction_sequence_count_is_near_lower_bound(
    spark, tokenizer_file, encode, limits, slack
):
    generator = TextGenerator()
    # Synthetic chat turns.
    rows = [
        (
            i,
            *(
                generator.sentence(int(generator.draw.expovariate(1 / 12)))
                for _ in range(2)
            ),
        )
        for i in range(400)
    ]
    rows += [
        (400, None, None),
        (401, generator.text(30), ""),
        (402, "", generator.text(30)),
    ]
    turns = table(
        spark, rows, doc_id=pa.int64(), prompt=pa.string(), response=pa.string()
    ).coalesce(1)
    sequences = pack_examples(
        build_instruction_examples(turns), tokenizer_file, EOS_ID, limits
    ).collect()

    expected = [
        token
        for i, prompt, response in rows
        for token in expected_tokens(i, encode(prompt), encode(response))
    ]
    assert unpack_sequences(sequences, limits) == as_multiset(expected)
    loss_tokens = sum(token[-1] for token in expected)
    lower_bound = max(
        len(expected) / limits.tokens,
        len(rows) / limits.segments,
        loss_tokens / limits.loss_tokens,
    )
    assert len(sequences) <= slack * lower_bound


def test_handles_missing_turns_and_empty_input(spark, tokenizer_file):
    turn_type = pa.struct({"text": pa.string(), "bears_loss": pa.bool_()})
    examples = table(
        spark,
        [(1, None), (2, []), (3, [None])],
        doc_id=pa.int64(),
        turns=pa.list_(turn_type),
    )
    sequences = pack_examples(examples, tokenizer_file, EOS_ID).collect()
    assert unpack_sequences(sequences, SequenceLimits()) == as_multiset(
        [(doc_id, 1, 0, EOS_ID, 0) for doc_id in (1, 2, 3)]
    )
    assert pack_examples(examples.limit(0), tokenizer_file, EOS_ID).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(loss_tokens=0)


def test_sample_corpus_padding_is_under_one_percent(spark, medium_snapshot, encode):
    pieces = queries.packed_pieces(spark, medium_snapshot).collect()
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        pieces_by_doc[piece.doc_id].append(piece)
    for row in queries.dataset(spark, medium_snapshot, "documents").collect():
        token_ids = np.array([*encode(row.text), EOS_ID], "<u4")
        start = 0
        for piece in pieces_by_doc[row.doc_id]:
            assert piece[1:5] == (
                start,
                piece.length,
                zlib.crc32(token_ids[start : start + piece.length]),
                len(token_ids),
            )
            start += piece.length
        assert start == len(token_ids)
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )

"""Pack examples into training sequences using vector bin packing.

Each sequence has three limits: tokens, segments, and tokens that contribute to the loss. The dot-product heuristic
(Panigrahy et al., 2011) fills one sequence at a time, always choosing the piece whose demand vector has the largest
weighted dot product with the remaining capacity. This pairs prompt-heavy examples with response-heavy ones.

No shuffle is needed: each task packs its own partition, one bounded pool at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from castledger.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    sizes_to_offsets,
    slice_by_size,
)
from castledger.llm.documents import sanitize_text
from castledger.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    Encoder,
    broadcast_encoder,
    append_end_marker,
)

# Limits on the pool of pieces a task packs at once: approximate total tokens and maximum piece count.
POOL_TOKENS = 1 << 22
POOL_PIECES = 8192

_SEQUENCES_PER_BATCH = 256
# A sequence id stores the partition id in its high bits and the index within the partition in this many low bits.
_SEQUENCE_INDEX_BITS = 33
_PIECE_TYPE = pa.struct(
    dict.fromkeys(["doc_id", "start", "length", "doc_tokens", "offset"], pa.int64())
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_loss_tokens": pa.int64(),
        "ids": pa.binary(),
        "loss_mask": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError(f"every limit must be at least 1: {self}")


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray
    loss_mask: np.ndarray


def build_document_examples(docs: DataFrame) -> DataFrame:
    """Convert plain documents to single-turn examples where every token contributes to the loss."""
    return docs.select(
        "doc_id",
        F.array(F.struct("text", F.lit(True).alias("bears_loss"))).alias("turns"),
    )


def build_instruction_examples(
    rows: DataFrame, prompt: str = "prompt", response: str = "response"
) -> DataFrame:
    """Convert ``doc_id``, prompt and response rows to examples where only the response contributes to the loss."""
    turns = [
        F.struct(F.col(name).alias("text"), F.lit(name == response).alias("bears_loss"))
        for name in (prompt, response)
    ]
    return rows.select("doc_id", F.array(*turns).alias("turns"))


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize and pack examples with columns ``doc_id`` and ``turns`` (structs of ``text, bears_loss``).

    Each example is encoded as the token ids of its turns followed by ``end_id``, which contributes to the loss if
    the last turn does. An example is split only if it exceeds a limit on its own. Each output row has
    ``sequence_id``, ``n_tokens``, ``n_loss_tokens``, the binary ``ids`` and ``loss_mask`` (one byte per id), both
    padded to the token limit, and ``pieces``. Each piece records its ``doc_id``, ``start`` in the example,
    ``length``, the example's ``doc_tokens``, and ``offset`` in the sequence.

    Duplicate rows and rows with null ids are kept. Null texts and turns are treated as empty, and a null
    ``bears_loss`` as false. Ties between pieces are broken by input order. Other columns are ignored, and empty
    input produces no sequences.
    """
    turns = F.transform(
        "turns",
        lambda turn: F.struct(
            sanitize_text(turn["text"]).alias("text"),
            F.coalesce(turn["bears_loss"], F.lit(False)).alias("bears_loss"),
        ),
    )
    cleaned_examples = examples.select(
        F.col("doc_id").cast("bigint"), F.coalesce(turns, F.array()).alias("turns")
    )
    encoder = broadcast_encoder(examples.sparkSession, tokenizer_path)
    pack = partial(_pack_partition, encoder, end_id, pad_id, np.array(astuple(limits)))
    return cleaned_examples.mapInArrow(pack, from_arrow_schema(_SEQUENCE_SCHEMA))


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[list[int]]:
    """Pack the rows of ``demands`` into bins of the given ``capacity`` and yield each bin's row indices.

    Every row must fit in an empty bin. Dimensions are weighted by total demand, so the scarcest one matters most.
    """
    relative_demands = demands / capacity
    weighted_demands = np.ascontiguousarray(
        (relative_demands * relative_demands.sum(axis=0) / capacity).T
    )
    pending_demands = demands.T.copy()
    num_pending = len(demands)
    while num_pending:
        item_indices = []
        remaining_capacity = capacity.copy()
        while (
            fits := (pending_demands <= remaining_capacity[:, None]).all(axis=0)
        ).any():
            best_index = int(np.argmax((remaining_capacity @ weighted_demands) * fits))
            item_indices.append(best_index)
            remaining_capacity -= pending_demands[:, best_index]
            pending_demands[0, best_index] = capacity[0] + 1
        num_pending -= len(item_indices)
        yield item_indices


def _pack_partition(
    encoder: Callable[[], Encoder],
    end_id: int,
    pad_id: int,
    capacity: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    max_tokens, _, max_loss_tokens = capacity.tolist()
    next_id = TaskContext.get().partitionId() << _SEQUENCE_INDEX_BITS
    examples = _tokenize_examples(encoder, end_id, batches)
    for pool in _iter_pools(
        piece
        for example in examples
        for piece in _split_example(example, max_tokens, max_loss_tokens)
    ):
        demands = np.array(
            [(len(piece.ids), 1, np.count_nonzero(piece.loss_mask)) for piece in pool]
        )
        sequences = [
            [pool[index] for index in piece_indices]
            for piece_indices in pack_bins_by_dot_product(demands, capacity)
        ]
        for start in range(0, len(sequences), _SEQUENCES_PER_BATCH):
            yield _build_sequence_batch(
                sequences[start : start + _SEQUENCES_PER_BATCH],
                next_id + start,
                max_tokens,
                pad_id,
            )
        next_id += len(sequences)


def _tokenize_examples(
    encoder: Callable[[], Encoder], end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_Piece]:
    """Tokenize each example and yield it as a single unsplit piece."""
    for batch in batches:
        example_offsets = sizes_to_offsets(
            pc.list_value_length(batch["turns"]).to_numpy()
        )
        texts, loss_flags = batch["turns"].flatten().flatten()
        example_bytes = np.diff(
            sizes_to_offsets(pc.binary_length(texts).to_numpy())[example_offsets]
        )
        for chunk in slice_by_size(example_bytes, CHUNK_BYTES):
            turn_slice = slice(
                example_offsets[chunk.start], example_offsets[chunk.stop]
            )
            example_bounds = (
                example_offsets[chunk.start : chunk.stop + 1] - turn_slice.start
            )
            turn_has_loss = loss_flags[turn_slice].to_numpy(zero_copy_only=False)
            ends_with_loss = np.append(False, turn_has_loss)[example_bounds[1:]] & (
                np.diff(example_bounds) > 0
            )
            turn_ids, turn_offsets = encoder().encode(texts[turn_slice])
            ids, offsets = append_end_marker(
                turn_ids, turn_offsets[example_bounds], end_id
            )
            mask, _ = append_end_marker(
                np.repeat(turn_has_loss, np.diff(turn_offsets)),
                turn_offsets[example_bounds],
                ends_with_loss,
            )
            for doc_id, (start, stop) in zip(
                batch["doc_id"][chunk].to_pylist(), pairwise(offsets.tolist())
            ):
                yield _Piece(doc_id, 0, stop - start, ids[start:stop], mask[start:stop])


def _split_example(
    example: _Piece, max_tokens: int, max_loss_tokens: int
) -> Iterator[_Piece]:
    """Split an example into the fewest pieces that each fit in an empty sequence."""
    start = 0
    while start < example.doc_tokens:
        mask = example.loss_mask[start : start + max_tokens]
        if np.count_nonzero(mask) > max_loss_tokens:
            mask = mask[: np.flatnonzero(mask)[max_loss_tokens]]
        yield _Piece(
            example.doc_id,
            start,
            example.doc_tokens,
            example.ids[start : start + len(mask)],
            mask,
        )
        start += len(mask)


def _iter_pools(pieces: Iterable[_Piece]) -> Iterator[list[_Piece]]:
    pool, num_tokens = [], 0
    for piece in pieces:
        pool.append(piece)
        num_tokens += len(piece.ids)
        if num_tokens >= POOL_TOKENS or len(pool) >= POOL_PIECES:
            yield pool
            pool, num_tokens = [], 0
    if pool:
        yield pool


def _build_sequence_batch(
    sequences: list[list[_Piece]], first_id: int, max_tokens: int, pad_id: int
) -> pa.RecordBatch:
    ids = np.full((len(sequences), max_tokens), pad_id, TOKEN_ID_DTYPE)
    mask = np.zeros((len(sequences), max_tokens), np.uint8)
    token_counts, layouts = [], []
    for row, pieces in enumerate(sequences):
        offset, layout = 0, []
        for piece in pieces:
            end = offset + len(piece.ids)
            ids[row, offset:end], mask[row, offset:end] = piece.ids, piece.loss_mask
            layout.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            )
            offset = end
        token_counts.append(offset)
        layouts.append(layout)
    row_offsets = np.arange(len(sequences) + 1) * max_tokens
    columns = [
        first_id + np.arange(len(sequences)),
        token_counts,
        mask.sum(axis=1, dtype=np.int64),
        to_binary_array(ids.ravel(), row_offsets),
        to_binary_array(mask.ravel(), row_offsets),
        layouts,
    ]
    return pa.record_batch(columns, schema=_SEQUENCE_SCHEMA)

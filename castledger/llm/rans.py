"""Static range asymmetric numeral system (rANS) coding (Duda, 2013) with interleaved states (Giesen, 2014).

Token ids are split into equal-length blocks that share one frequency table. Within a block, ids are assigned
round-robin to ``NUM_LANES`` coder states that share one stream of 32-bit words. Each block stores its final states
as a checkpoint and a CRC-32 of its ids, so it can be decoded and verified independently. Each coding step is
vectorized across all lanes of all blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from castledger.llm.tokenizing import TOKEN_ID_DTYPE

NUM_LANES = 64

# States stay in [2**31, 2**63) between steps, so renormalisation needs at most one word.
_STATE_LOWER_BOUND = 1 << 31
_STATE_BITS = 63
_WORD_BITS = 32
# Frequencies sum to at least 2**4 slots per distinct id, which keeps the quantization loss small.
_EXTRA_PRECISION_BITS = 4
_MIN_PRECISION_BITS = 16


class CorruptBlockError(ValueError):
    """Raised when a block's decoded ids don't match its checksum."""


class Block(NamedTuple):
    """A block of ``length`` encoded ids, with the initial decoder ``states``, ``words`` stream and id checksum."""

    length: int
    states: bytes
    words: bytes
    crc32: int


@dataclass(frozen=True)
class FrequencyTable:
    """The distinct ``ids`` in ascending order, with positive ``frequencies`` that sum to a power of two."""

    ids: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> FrequencyTable:
        counts = np.bincount(ids)
        distinct_ids = np.flatnonzero(counts)
        num_slots = 1 << max(
            _MIN_PRECISION_BITS, len(distinct_ids).bit_length() + _EXTRA_PRECISION_BITS
        )
        frequencies = 1 + counts[distinct_ids] * (num_slots - len(distinct_ids)) // len(
            ids
        )
        frequencies[frequencies.argmax()] += num_slots - frequencies.sum()
        return cls(distinct_ids, frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> FrequencyTable:
        deltas, frequencies = (
            np.frombuffer(zlib.decompress(data), "<u4").astype(np.int64).reshape(2, -1)
        )
        return cls(np.cumsum(deltas), frequencies)

    def to_bytes(self) -> bytes:
        """Serialize the delta-encoded ids, then the frequencies, as a zlib stream, which has its own checksum."""
        return zlib.compress(
            np.concatenate([np.diff(self.ids, prepend=0), self.frequencies]).astype(
                "<u4"
            )
        )

    @property
    def precision(self) -> int:
        return int(self.frequencies.sum()).bit_length() - 1

    @property
    def first_slots(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies


def encode_blocks(
    ids: np.ndarray, table: FrequencyTable, target_block_length: int
) -> list[Block]:
    """Encode non-empty ``ids`` into blocks of about ``target_block_length``. Only the last block may be shorter."""
    num_steps = -(-len(ids) // (NUM_LANES * -(-len(ids) // target_block_length)))
    block_length = num_steps * NUM_LANES
    padded_ids = np.pad(
        ids,
        (0, -len(ids) % block_length),
        constant_values=table.ids[table.frequencies.argmax()],
    )
    id_grid = padded_ids.reshape(-1, num_steps, NUM_LANES)
    frequency_by_id, first_slot_by_id = np.zeros((2, table.ids[-1] + 1), np.int64)
    frequency_by_id[table.ids], first_slot_by_id[table.ids] = (
        table.frequencies,
        table.first_slots,
    )

    precision = table.precision
    states = np.full((len(id_grid), NUM_LANES), _STATE_LOWER_BOUND, "<i8")
    words = np.empty(id_grid.shape, "<u4")
    emitted = np.empty(id_grid.shape, bool)
    # rANS is last-in, first-out, so encode the ids in reverse order.
    for step in reversed(range(num_steps)):
        step_ids = id_grid[:, step].astype(np.int64)
        frequencies = frequency_by_id[step_ids]
        needs_renorm = emitted[:, step] = (
            states >> (_STATE_BITS - precision) >= frequencies
        )
        words[:, step] = states
        quotients, remainders = np.divmod(
            states >> (needs_renorm * _WORD_BITS), frequencies
        )
        states[:] = (quotients << precision) + remainders + first_slot_by_id[step_ids]

    ids_by_block = (
        ids[start : start + block_length].astype(TOKEN_ID_DTYPE)
        for start in range(0, len(ids), block_length)
    )
    return [
        Block(
            len(block_ids),
            states[index].tobytes(),
            words[index][emitted[index]].tobytes(),
            zlib.crc32(block_ids),
        )
        for index, block_ids in enumerate(ids_by_block)
    ]


def decode_blocks(blocks: Sequence[Block], table: FrequencyTable) -> np.ndarray:
    """Decode any non-empty selection of blocks encoded with ``table`` and return their concatenated ids."""
    id_by_slot = np.repeat(table.ids, table.frequencies).astype(TOKEN_ID_DTYPE)
    frequency_by_slot = np.repeat(table.frequencies, table.frequencies).astype(np.int32)
    remainder_by_slot = (
        np.arange(len(id_by_slot)) - np.repeat(table.first_slots, table.frequencies)
    ).astype(np.int32)

    precision = table.precision
    states = np.concatenate([np.frombuffer(block.states, "<i8") for block in blocks])
    words = np.frombuffer(
        b"".join([*(block.words for block in blocks), bytes(4)]), "<u4"
    )
    last_read = np.cumsum([-1, *(len(block.words) // 4 for block in blocks[:-1])])
    id_grid = np.empty(
        (
            len(blocks),
            -(-max(block.length for block in blocks) // NUM_LANES),
            NUM_LANES,
        ),
        TOKEN_ID_DTYPE,
    )
    for step in range(id_grid.shape[1]):
        slots = states & (len(id_by_slot) - 1)
        id_grid[:, step] = id_by_slot[slots].reshape(-1, NUM_LANES)
        states = (
            frequency_by_slot[slots] * (states >> precision) + remainder_by_slot[slots]
        )
        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        block_indices = renorm_lanes // NUM_LANES
        words_needed = np.bincount(block_indices, minlength=len(blocks))
        last_read += words_needed
        word_indices = (last_read - np.cumsum(words_needed))[block_indices] + np.arange(
            1, len(renorm_lanes) + 1
        )
        states[renorm_lanes] = states[renorm_lanes] << _WORD_BITS | words.take(
            word_indices, mode="clip"
        )

    ids_by_block = [
        decoded.ravel()[: block.length] for decoded, block in zip(id_grid, blocks)
    ]
    for index, (block_ids, block) in enumerate(zip(ids_by_block, blocks)):
        if zlib.crc32(block_ids) != block.crc32:
            raise CorruptBlockError(
                f"block {index} of {len(blocks)} fails its checksum"
            )
    return np.concatenate(ids_by_block)

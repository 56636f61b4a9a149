"""Executor-side operations on one block of links. Arrays are serialised as bytes, which Spark copies in bulk."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARRAY_DTYPES = {
    # Node ids in ascending order, their in-block and total degrees, and whether this block emits each node's result.
    "nodes": np.int64,
    "sizes": np.int32,
    "degrees": np.int64,
    "owned": np.bool_,
    # For each link, ordered by local node, the index of its remote endpoint in the received values.
    "sources": np.int32,
    # Indices of the nodes whose values are sent, ordered by destination block, and the split offsets between blocks.
    "sent": np.int32,
    "cuts": np.int32,
    # For each of this side's hubs in the block, its node index and its hub index.
    "hub_places": np.int32,
    "hubs": np.int32,
    # For each link to a hub on the other side, the local node index and the remote hub index.
    "far_hub_places": np.int32,
    "far_hubs": np.int32,
}
BLOCK_SCHEMA = ", ".join(["block int", *[f"{name} binary" for name in _ARRAY_DTYPES]])
MESSAGE_SCHEMA = "block int, sender int, numbers binary, hub_sums binary"


def arrange(
    batches: Iterator[pa.RecordBatch],
    blocks: int,
    hubs: list[tuple[int, int, int]],
    far_hubs: list[int],
) -> Iterator[pa.RecordBatch]:
    """Build a ``BLOCK_SCHEMA`` row from one block's ``node, far_node, block, far_block``, independent of row order.

    ``hubs`` holds (id, degree, owning block) tuples. Both ``hubs`` and ``far_hubs`` must be in ascending order.
    """
    if not (batches := list(batches)):
        return
    links = pa.Table.from_batches(batches)
    nodes, local_idx, sizes = np.unique(
        links["node"].to_numpy(), return_inverse=True, return_counts=True
    )
    remote_nodes, remote_idx = np.unique(
        links["far_node"].to_numpy(), return_inverse=True
    )
    remote_blocks = links["far_block"].to_numpy().astype(np.int64)
    sources = np.unique(
        remote_blocks * len(remote_nodes) + remote_idx, return_inverse=True
    )[1]
    routes = np.sort(remote_blocks * len(nodes) + local_idx)
    routes = routes[np.diff(routes, prepend=-1) > 0]

    block_id = links["block"][0].as_py()
    degrees = sizes.copy()
    is_owned = np.ones(len(nodes), bool)
    hub_ids, hub_degrees, owner_blocks = np.array(hubs, np.int64).reshape(-1, 3).T
    _, hub_node_idx, hub_idx = np.intersect1d(
        nodes, hub_ids, assume_unique=True, return_indices=True
    )
    degrees[hub_node_idx], is_owned[hub_node_idx] = (
        hub_degrees[hub_idx],
        owner_blocks[hub_idx] == block_id,
    )
    is_hub_link = np.isin(remote_nodes, far_hubs)[remote_idx]
    hub_routes = np.sort(
        np.searchsorted(far_hubs, remote_nodes[remote_idx[is_hub_link]]) * len(nodes)
        + local_idx[is_hub_link]
    )
    arrays = {
        "nodes": nodes,
        "sizes": sizes,
        "degrees": degrees,
        "owned": is_owned,
        "sources": np.sort(local_idx * len(links) + sources) % len(links),
        "sent": routes % len(nodes),
        "cuts": np.searchsorted(routes, np.arange(1, blocks) * len(nodes)),
        "hub_places": hub_node_idx,
        "hubs": hub_idx,
        "far_hub_places": hub_routes % len(nodes),
        "far_hubs": hub_routes // len(nodes),
    }
    buffers = {
        name: arrays[name].astype(dtype).tobytes()
        for name, dtype in _ARRAY_DTYPES.items()
    }
    yield from build_block_row(block_id, **buffers).to_batches()


def build_block_row(block_id: int, **values: object) -> pa.Table:
    """Build a single-row table with a ``block`` column and one column per keyword argument."""
    return pa.table(
        {
            "block": pa.array([block_id], pa.int32()),
            **{name: [value] for name, value in values.items()},
        }
    )


class Block:
    """Wrapper around a ``BLOCK_SCHEMA`` row and any state columns joined to it."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        self.number = row["block"][0].as_py()
        self._row = row

    def __getitem__(self, name: str) -> np.ndarray:
        return self.array(name, _ARRAY_DTYPES[name])

    def array(self, name: str, kind: type) -> np.ndarray:
        return np.frombuffer(self._row[name][0].as_buffer(), kind)

    def send(self, node_values: np.ndarray) -> pa.Table:
        """Build a ``MESSAGE_SCHEMA`` row for each block on the other side, given one value per node."""
        payloads = [
            node_values[indices].tobytes()
            for indices in np.split(self["sent"], self["cuts"])
        ]
        hub_sums = np.bincount(
            self["far_hubs"], node_values[self["far_hub_places"]]
        ).tobytes()
        receivers = np.arange(len(payloads), dtype=np.int32)
        senders = np.full_like(receivers, self.number)
        return pa.table(
            {
                "block": receivers,
                "sender": senders,
                "numbers": payloads,
                "hub_sums": [hub_sums] * len(payloads),
            }
        )

    def totals(self, messages: pa.Table) -> np.ndarray:
        """Sum the incoming values for each node. A hub's sum covers its links in all blocks."""
        offsets = np.cumsum(self["sizes"]) - self["sizes"]
        totals = np.add.reduceat(
            received(messages, np.float64)[self["sources"]], offsets
        )
        hub_totals = np.zeros(self["hubs"].max(initial=-1) + 1)
        for partial_sums in _read_arrays_by_sender(messages, "hub_sums", np.float64):
            hub_totals[: len(partial_sums)] += partial_sums[: len(hub_totals)]
        totals[self["hub_places"]] = hub_totals[self["hubs"]]
        return totals

    def by_node(self, name: str, kind: type) -> pa.Table:
        """Return each ``node`` with its value in the array ``name``. A hub is emitted only by its owning block."""
        return pa.table(
            {
                "node": self["nodes"][self["owned"]],
                name: self.array(name, kind)[self["owned"]],
            }
        )


def received(messages: pa.Table, kind: type) -> np.ndarray:
    """Concatenate a block's incoming values in the order indexed by its ``sources`` array."""
    return np.concatenate(_read_arrays_by_sender(messages, "numbers", kind))


def _read_arrays_by_sender(
    messages: pa.Table, name: str, kind: type
) -> list[np.ndarray]:
    return [
        np.frombuffer(messages[name][row_idx].as_buffer(), kind)
        for row_idx in np.argsort(messages["sender"].to_numpy())
    ]


def make_block_mapper(func: Callable[[Block], pa.Table]) -> Callable:
    """Wrap a per-block function for use with ``mapInArrow``."""

    def map_batches(batches):
        for batch in batches:
            for row_idx in range(batch.num_rows):
                yield from func(Block(batch.slice(row_idx, 1))).to_batches()

    return map_batches


def make_message_handler(func: Callable[[Block, pa.Table], pa.Table]) -> Callable:
    """Wrap ``func`` for a cogroup of blocks and messages. Empty blocks have no row and are skipped."""
    return lambda row, messages: (
        func(Block(row), messages) if row.num_rows else pa.table({})
    )

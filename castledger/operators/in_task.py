"""Union-find and breadth-first search steps that run in Python workers on bounded chunks of a partition."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chunk_roots(
    batches: Iterator[pa.RecordBatch], edges_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    """For each edge chunk, yield every ``node`` with its ``root``: the connected node with the lowest ``priority``.

    The input columns are an edge's two endpoints followed by their priorities. Each node's priority must be unique.
    """
    for chunk in _chunk_batches(batches, edges_per_chunk):
        columns = [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        priorities, first_idx, ranks = np.unique(
            np.concatenate(columns[2:]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate(columns[:2])[first_idx]
        roots = find_component_roots(ranks.reshape(2, -1), len(nodes))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "priority": priorities[roots]}
        )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[list[pa.RecordBatch]]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += batch.num_rows
        if num_rows >= chunk_size:
            yield chunk
            chunk, num_rows = [], 0
    if chunk:
        yield chunk


def find_component_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node index in each node's connected component. ``edges`` has shape (2, number of edges).

    This is a vectorised union-find: hook each edge's larger endpoint to the smaller, compress paths, and repeat.
    """
    parent = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent


def compute_bfs_distances(component: pa.Table, start_distance: int) -> pa.Table:
    """Return ``member, distance`` by BFS over connected ``group, member`` links, starting at ``on_frontier`` groups."""
    members, member_idx = np.unique(component["member"].to_numpy(), return_inverse=True)
    group_idx = (
        len(members) + np.unique(component["group"].to_numpy(), return_inverse=True)[1]
    )
    src = np.concatenate([member_idx, group_idx])
    dst = np.concatenate([group_idx, member_idx])
    neighbours = dst[np.argsort(src)]
    degrees = np.bincount(src)
    end_offsets = np.cumsum(degrees)

    depths = np.full(len(degrees), -1)
    frontier = np.unique(group_idx[component["on_frontier"].to_numpy()])
    depth = 0
    while len(frontier):
        depths[frontier] = depth
        sizes = degrees[frontier]
        adjacent = neighbours[
            np.repeat(end_offsets[frontier] - np.cumsum(sizes), sizes)
            + np.arange(sizes.sum())
        ]
        frontier = np.unique(adjacent[depths[adjacent] < 0])
        depth = depth + 1
    return pa.table(
        {"member": members, "distance": start_distance + depths[: len(members)] // 2}
    )

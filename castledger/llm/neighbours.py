"""Approximate nearest neighbour search using query-aware LSH with collision counting (Huang et al., 2015).

Each hash is a random projection of the unit vectors, stored as a sorted array. A vector collides with a query when
it falls in a window centred on the query's projection. Widening the windows searches a larger radius in the same
arrays (virtual rehashing). Cosine similarity is computed only for vectors that reach the collision threshold.

Vectors are hash-partitioned into shards and queries into blocks. Each task searches one block against one shard (a
tile), so neither side is broadcast and heavily duplicated embeddings do not cause skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castledger.operators.joins import get_shuffle_partitions
from castledger.operators.rows import top_n_per_group
from castledger.operators.stages import stage

# Approximate number of vectors and queries held by each task.
SHARD_ROWS = 8192
BLOCK_QUERIES = 8192

# Vector and query batch sizes, chosen so the collision counters fit in the CPU cache.
_ARRAY_ROWS = 1024
_QUERIES_AT_ONCE = 256
_MAX_DISTANCE = 2.0
_EPSILON = 1e-6


@dataclass(frozen=True)
class LshConfig:
    """Configuration for the LSH search.

    Each window has a half-width of ``window`` times the search radius. The radius starts at ``first_radius`` and is
    multiplied by ``growth`` until it contains enough neighbours. A vector within the radius is missed with
    probability at most ``miss_probability``.
    """

    projections: int = 240
    window: float = 1.7
    first_radius: float = 0.25
    growth: float = 2.0
    miss_probability: float = 0.02
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.projections <= 255:
            raise ValueError(
                "collisions are counted in bytes, so there must be 1 to 255 projections"
            )
        if (
            min(self.window, self.first_radius, self.growth - 1) <= 0
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(
                f"the windows must have a width and grow, and misses need a probability: {self}"
            )

    @property
    def threshold(self) -> int:
        """Collision count that a vector exactly at the search radius fails to reach with at most ``miss_probability``."""
        hit_prob = math.erf(self.window / math.sqrt(2))
        trials = self.projections
        binomial_pmf = (
            math.comb(trials, hits) * hit_prob**hits * (1 - hit_prob) ** (trials - hits)
            for hits in range(trials)
        )
        return sum(
            cumulative_prob <= self.miss_probability
            for cumulative_prob in accumulate(binomial_pmf)
        )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by cosine similarity.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query is compared with vectors that
    have the same dimension and a different id, and all are returned if there are fewer than ``k``. Ties go to the
    smaller id. Duplicate ids count once, with their best score. Rows are dropped if the id is null or the vector is
    null, zero, or has a null or non-finite component. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    staged_vectors = stage(_filter_valid_vectors(vectors))
    staged_queries = stage(_filter_valid_vectors(queries))
    num_buckets = {
        "shard": math.ceil(staged_vectors.count / SHARD_ROWS) or 1,
        "block": math.ceil(staged_queries.count / BLOCK_QUERIES) or 1,
    }
    tile_keys = ["shard", "block", "dimensions"]

    def partition_by_tile(
        rows: DataFrame, bucket_column: str, replica_column: str
    ) -> DataFrame:
        return (
            rows.withColumn(
                bucket_column,
                F.pmod(
                    F.hash("vec_id", "embedding"), F.lit(num_buckets[bucket_column])
                ),
            )
            .withColumn(
                replica_column,
                F.explode(F.sequence(F.lit(0), F.lit(num_buckets[replica_column] - 1))),
            )
            .withColumn("dimensions", F.size("embedding"))
            .repartition(get_shuffle_partitions(rows), *tile_keys)
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k, config)

    blocks = partition_by_tile(staged_queries.rows, "block", "shard")
    shards = partition_by_tile(staged_vectors.rows, "shard", "block")
    tiles = blocks.groupBy(*tile_keys).cogroup(shards.groupBy(*tile_keys))
    candidates = tiles.applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_n_per_group(
        deduplicated, ["query_id"], [F.desc("score"), F.asc("vec_id")], k
    )
    return ranked.select(
        "query_id", F.col("place").cast("int").alias("rank"), "vec_id", "score"
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_rows = rows.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_rows.select(F.col("vec_id").cast("bigint"), "embedding").distinct()


class _ProjectedVectors:
    """The queries or indexed vectors of a tile. ``marks`` holds the random projections of their unit vectors."""

    def __init__(self, rows: pa.Table, config: LshConfig) -> None:
        self.ids = rows["vec_id"].to_numpy()
        values = (
            rows["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(len(rows), -1)
        )
        # Scaling by a power of two preserves cosine similarity and avoids overflow or underflow when squaring.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))
        projection_matrix = np.random.default_rng(config.seed).standard_normal(
            (config.projections, values.shape[1])
        )
        self.marks = projection_matrix @ self.values.T / self.norms


class _ProjectionIndex:
    """Index over a batch of vectors: the sorted values of each projection and each vector's rank within them."""

    def __init__(self, projections: np.ndarray) -> None:
        order = np.argsort(projections, axis=1)
        self._marks = np.take_along_axis(projections, order, axis=1)
        self._ranks = np.empty(projections.shape, np.uint16)
        np.put_along_axis(self._ranks, order, np.arange(projections.shape[1]), axis=1)

    def collisions(self, centres: np.ndarray, half_widths: np.ndarray) -> np.ndarray:
        """For each query-vector pair, count the projections where the vector falls in the query's window."""
        counts = np.zeros((len(half_widths), self._ranks.shape[1]), np.uint8)
        for sorted_values, ranks, centre in zip(self._marks, self._ranks, centres):
            start, end = sorted_values.searchsorted(
                [centre - half_widths, centre + half_widths]
            ).astype(np.uint16)
            # Ranks before the window wrap around to large unsigned values, so one comparison checks both bounds.
            counts += (ranks - start[:, None] < (end - start)[:, None]).view(np.uint8)
        return counts


class _NeighbourSearch:
    """Track the running top-k neighbours for a batch of queries as a shard's indexes are scanned in turn."""

    def __init__(
        self, queries: _ProjectedVectors, rows: np.ndarray, k: int, config: LshConfig
    ) -> None:
        self._queries = queries
        self._rows = rows
        self._k = k
        self._hashing = config
        self._threshold = config.threshold
        self._kth_score = np.full(len(rows), -np.inf)
        self._best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def scan(
        self,
        index: _ProjectionIndex,
        shard: _ProjectedVectors,
        vector_indices: np.ndarray,
    ) -> None:
        """Expand each query's radius until it covers the k-th neighbour, starting at that distance if already known."""
        radius = np.where(
            np.isfinite(self._kth_score),
            self._kth_distance(),
            self._hashing.first_radius,
        )
        visited = self._queries.ids[self._rows, None] == shard.ids[vector_indices]
        active = np.arange(len(self._rows))
        while len(active):
            half_widths = self._hashing.window * (radius[active] + _EPSILON)
            meets_threshold = (
                index.collisions(
                    self._queries.marks[:, self._rows[active]], half_widths
                )
                >= self._threshold
            )
            query_indices, candidates = np.nonzero(meets_threshold & ~visited[active])
            visited[active] |= meets_threshold
            for start in range(0, len(query_indices), _ARRAY_ROWS):
                chunk = slice(start, start + _ARRAY_ROWS)
                self._verify(
                    active[query_indices[chunk]],
                    shard,
                    vector_indices[candidates[chunk]],
                )
            active = active[self._kth_distance()[active] > radius[active]]
            next_radius = np.where(
                radius < _MAX_DISTANCE, radius * self._hashing.growth, np.inf
            )
            radius = np.minimum(next_radius, self._kth_distance())

    def result(self) -> pa.Table:
        query_indices, ids, scores = self._best
        return _build_result_table(
            self._queries.ids[self._rows[query_indices]], ids, scores
        )

    def _kth_distance(self) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * self._kth_score, 0))

    def _verify(
        self,
        query_indices: np.ndarray,
        shard: _ProjectedVectors,
        candidates: np.ndarray,
    ) -> None:
        rows = self._rows[query_indices]
        dot_products = (self._queries.values[rows] * shard.values[candidates]).sum(
            axis=1
        )
        scores = dot_products / (self._queries.norms[rows] * shard.norms[candidates])
        meets_cutoff = scores >= self._kth_score[query_indices]
        if meets_cutoff.any():
            new_matches = (
                query_indices[meets_cutoff],
                shard.ids[candidates[meets_cutoff]],
                scores[meets_cutoff],
            )
            self._keep_best(*map(np.concatenate, zip(self._best, new_matches)))

    def _keep_best(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        pair_order = np.lexsort((-scores, ids, query_indices))
        deduplicated = pair_order[
            np.append(
                True,
                (np.diff(query_indices[pair_order]) != 0)
                | (np.diff(ids[pair_order]) != 0),
            )
        ]
        ranked = deduplicated[
            np.lexsort((-scores[deduplicated], query_indices[deduplicated]))
        ]
        ranks = np.arange(len(ranked)) - query_indices[ranked].searchsorted(
            query_indices[ranked]
        )
        top_k = ranked[ranks < self._k]
        kth = ranked[ranks == self._k - 1]
        self._best = query_indices[top_k], ids[top_k], scores[top_k]
        self._kth_score[query_indices[kth]] = scores[kth]


def _search_tile(
    block: pa.Table, shard_rows: pa.Table, k: int, config: LshConfig
) -> pa.Table:
    if not len(block) or not len(shard_rows):
        return _build_result_table(
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        )
    queries = _ProjectedVectors(block, config)
    shard = _ProjectedVectors(shard_rows.sort_by("vec_id"), config)
    searches = [
        _NeighbourSearch(queries, rows, k, config)
        for rows in _parts(len(block), _QUERIES_AT_ONCE)
    ]
    for vector_indices in _parts(len(shard_rows), _ARRAY_ROWS):
        index = _ProjectionIndex(shard.marks[:, vector_indices])
        for search in searches:
            search.scan(index, shard, vector_indices)
    return pa.concat_tables(search.result() for search in searches)


def _parts(rows: int, size: int) -> list[np.ndarray]:
    return np.array_split(np.arange(rows), math.ceil(rows / size))


def _build_result_table(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})

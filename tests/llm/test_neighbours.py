"""Test approximate nearest-neighbour search against brute-force cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from castledger.llm import neighbours, queries
from castledger.llm.neighbours import LshConfig, find_nearest_neighbours
from tests.llm.corpora import table


def make_vectors(spark, rows):
    clashing_columns = {"score": pa.string(), "rank": pa.string(), "shard": pa.string()}
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        **clashing_columns
    )


def check_and_compute_recall(results, embeddings, query_ids, k=5):
    """Validate ranks and scores, and return recall@k against the exact nearest neighbours."""
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -np.inf
        rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [similarities[row.vec_id] for row in rows], abs=1e-12
        )
        hits += len({row.vec_id for row in rows} & set(np.argsort(-similarities)[:k]))
    return hits / (k * len(query_ids))


def test_recall_across_multiple_shards_blocks_and_arrays(spark, monkeypatch):
    for name, size in {
        "SHARD_ROWS": 1000,
        "BLOCK_QUERIES": 60,
        "_ARRAY_ROWS": 300,
        "_QUERIES_AT_ONCE": 16,
    }.items():
        monkeypatch.setattr(neighbours, name, size)
    rng = np.random.default_rng(0)
    embeddings = rng.standard_normal((3000, 48)) * rng.uniform(0.1, 10, (3000, 1))
    df = make_vectors(spark, enumerate(embeddings.tolist()))
    assert (
        check_and_compute_recall(
            find_nearest_neighbours(df, df.filter("vec_id % 20 = 0")).collect(),
            embeddings,
            range(0, 3000, 20),
        )
        > 0.97
    )


def test_verifies_only_a_small_fraction_of_vectors(monkeypatch):
    candidate_counts = []
    original_verify = neighbours._NeighbourSearch._verify

    def count_and_verify(search, query_indices, *args):
        candidate_counts.append(len(query_indices))
        original_verify(search, query_indices, *args)

    monkeypatch.setattr(neighbours._NeighbourSearch, "_verify", count_and_verify)
    vectors = pa.table(
        {
            "vec_id": range(8000),
            "embedding": list(np.random.default_rng(0).standard_normal((8000, 32))),
        }
    )
    assert len(neighbours._search_tile(vectors[:50], vectors, 5, LshConfig())) == 250
    assert sum(candidate_counts) < 0.1 * 50 * 8000


def test_handles_edge_case_vectors_ties_and_too_few_candidates(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    df = make_vectors(
        spark,
        [
            *[(0, [1.0, 0.0])] * 2,
            *[
                (3, [1e300, 0.0]),
                (2, [1e-300, 0.0]),
                (4, [-1.0, 0.0]),
                (5, [0.0, 1.0]),
                (5, [3.0, 4.0]),
            ],
            *[
                (None, [1.0, 0.0]),
                (6, [1.0, 0.0, 0.0]),
                *enumerate(invalid_embeddings, 10),
            ],
        ],
    )
    result_df = find_nearest_neighbours(
        df, df.filter("vec_id = 0 OR vec_id > 5 OR vec_id IS NULL")
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 5, 0.6),
        (0, 4, 4, -1.0),
    ]
    assert (
        find_nearest_neighbours(df.limit(0), df).collect()
        == find_nearest_neighbours(df, df.limit(0)).collect()
        == []
    )


def test_breaks_ties_by_lowest_id_among_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    embedding = np.random.default_rng(2).standard_normal(37).tolist()
    df = make_vectors(spark, [(vec_id, embedding) for vec_id in range(2500)])
    results = sorted(
        find_nearest_neighbours(df, df.filter("vec_id IN (2, 2000)")).collect()
    )
    assert [row.vec_id for row in results] == [0, 1, 3, 4, 5, 0, 1, 2, 3, 4]


def test_recall_on_sample_embeddings(spark, full_snapshot):
    embeddings = np.array(
        [
            row.embedding
            for row in sorted(
                queries.dataset(spark, full_snapshot, "embeddings").collect()
            )
        ]
    )
    results = queries.embedding_neighbours(spark, full_snapshot).collect()
    assert (
        check_and_compute_recall(results, embeddings, range(0, len(embeddings), 50))
        >= 0.95
    )

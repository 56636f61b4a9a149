"""Tests for SimHash grouping against a brute-force pairwise comparison of fingerprints."""

import random
import re
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from castledger.llm import queries, simhash
from castledger.llm.golay import compute_bucket_keys, find_nearby_codewords
from castledger.llm.simhash import (
    drop_near_duplicates,
    merge_near_fingerprints,
    near_duplicate_groups,
)
from tests.comparing import as_multiset
from tests.llm.corpora import TextGenerator, make_documents, edge_case_rows, table


def reference_fingerprint(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    """Map each fingerprint to its connected component, linking pairs within Hamming distance ``max_distance``."""
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= max_distance and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_rows(rows, shingle_size=3, max_distance=2):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text, shingle_size)) for doc_id, text in rows
    ]
    components = reference_components(
        [value for _, value in doc_fingerprints], max_distance
    )

    def get_min_doc_id(value):
        return min(
            (
                i
                for i, other in doc_fingerprints
                if other in components[value] and i is not None
            ),
            default=None,
        )

    return [
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in doc_fingerprints
    ]


def to_signed_int64(values):
    return np.array(list(values), np.uint64).view(np.int64)


def flip_bits(value, bits):
    return value ^ sum(1 << bit for bit in bits)


def make_near_duplicates():
    generator, rows = TextGenerator(), []
    for first_id in range(0, 100, 10):
        words = generator.words(900)
        for doc_id in range(first_id, first_id + 6):
            words[generator.draw.randrange(len(words))] = "changed"
            rows.append((doc_id, " ".join(words)))
        rows.append((first_id + 6, "\n".join(words).replace("ba", "BA")))
    return rows


def test_golay_code_is_perfect():
    codewords = find_nearby_codewords(np.arange(1 << 11))
    assert np.bincount((codewords >= 0).sum(axis=1)).tolist() == [
        0,
        1 + 23 + 253,
        0,
        0,
        0,
        0,
        1771,
    ]


@pytest.mark.parametrize("max_distance", [1, 2, 3, 5])
def test_near_fingerprints_always_share_a_bucket_with_few_false_positives(max_distance):
    rng = random.Random(max_distance)
    sampled_flips = [rng.sample(range(64), max_distance) for _ in range(500)]
    bit_flips = (
        list(combinations(range(64), max_distance))
        if max_distance < 3
        else sampled_flips
    )
    for _ in range(10):
        value = rng.getrandbits(64)
        neighbors = [flip_bits(value, bits) for bits in bit_flips]
        rows, keys = compute_bucket_keys(
            to_signed_int64(
                [value, *neighbors, *(rng.getrandbits(64) for _ in range(300))]
            ),
            max_distance,
        )
        candidates = set(rows[np.isin(keys, keys[rows == 0])])
        assert (
            candidates >= set(range(len(neighbors) + 1))
            and len(candidates) < len(neighbors) + 5
        )


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(2, 1024), (2, 32), (3, 64)])
def test_merge_preserves_connectivity_of_dense_clusters_and_long_chains(
    spark, max_distance, bucket_size, monkeypatch
):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", bucket_size)
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    fingerprints = {
        flip_bits(centre, rng.sample(range(64), rng.randint(2, 5))) for _ in range(500)
    }
    for step in (max_distance, max_distance + 1):
        value = rng.getrandbits(64)
        fingerprints |= {
            value := flip_bits(value, rng.sample(range(64), step)) for _ in range(100)
        }
    id_by_fingerprint = {value: index for index, value in enumerate(fingerprints)}
    rows = list(
        zip(to_signed_int64(id_by_fingerprint).tolist(), id_by_fingerprint.values())
    )
    merged_df = merge_near_fingerprints(
        table(spark, rows, fingerprint=pa.int64(), leader=pa.int64()), max_distance
    )

    components = reference_components(id_by_fingerprint, max_distance)
    leaders = [
        min(map(id_by_fingerprint.get, components[value]))
        for value in id_by_fingerprint
    ]
    assert 10 < len(set(leaders)) < len(leaders) - 100
    assert as_multiset(merged_df) == as_multiset(
        list(zip(to_signed_int64(id_by_fingerprint).tolist(), leaders))
    )


def test_groups_match_reference_for_near_duplicates_and_edge_cases(spark, either_size):
    rows = make_near_duplicates() + edge_case_rows()
    expected = expected_rows(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10
    assert as_multiset(
        near_duplicate_groups(make_documents(spark, rows))
    ) == as_multiset(expected)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = make_near_duplicates() + edge_case_rows()
    docs_df = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df, shingle_words=2, max_distance=3)
    leaders = {
        (doc_id, value)
        for doc_id, value, min_doc_id in expected_rows(rows, 2, 3)
        if doc_id == min_doc_id
    }
    assert deduplicated_df.columns == docs_df.columns and as_multiset(
        deduplicated_df
    ) <= as_multiset(docs_df)
    assert as_multiset(
        [
            (row.doc_id, f"{reference_fingerprint(row.text, 2):016x}")
            for row in deduplicated_df.collect()
        ]
    ) == as_multiset(list(leaders))


def test_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_distance"):
        near_duplicate_groups(make_documents(spark, []), max_distance=6)


def test_groups_match_reference_for_sample_corpus(spark, small_snapshot):
    rows = (
        queries.dataset(spark, small_snapshot, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert as_multiset(queries.near_duplicates(spark, small_snapshot)) == as_multiset(
        expected_rows(rows)
    )


def test_texts_are_shuffled_once_after_map_side_deduplication(spark, capsys):
    drop_near_duplicates(make_documents(spark, edge_case_rows())).explain()
    plan_nodes = re.findall(
        r"Exchange|WindowGroupLimit .*Partial", capsys.readouterr().out
    )
    # The last Exchange shuffles the group leaders' keys.
    assert [node.split()[0] for node in plan_nodes] == [
        "Exchange",
        "WindowGroupLimit",
        "Exchange",
    ]

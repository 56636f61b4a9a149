"""Near-duplicate detection with SimHash (Charikar, 2002) and Golay-code bucket keys.

Identical fingerprints are deduplicated first, so a group of exact duplicates takes one row. Distinct fingerprints
are bucketed by key, and Hamming distances are verified within each bucket. No match is missed, and candidate pairs
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castledger.llm.batches import slice_by_size
from castledger.llm.documents import (
    nest_documents,
    document_key,
    sanitize_text,
    unnest_documents,
)
from castledger.llm.golay import MAX_DISTANCE, compute_bucket_keys
from castledger.operators.components import connected_members
from castledger.operators.in_task import find_component_roots
from castledger.operators.joins import join_lookup
from castledger.operators.rows import union_by_name, top_n_per_group
from castledger.operators.stages import frees_stages, materialize, stage

HASH_SEED = 42
# Buckets with more fingerprints than this are split. Must be at least 2 ** MAX_DISTANCE.
BUCKET_SIZE = 1024

_FINGERPRINT_BATCH_SIZE = 20_000


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    Shingles are word n-grams, split on ASCII whitespace with A-Z lowercased; a shorter text is a single shingle. A
    bit is set if it is set in the XXH64 of more than half the shingles. Null texts and texts with no words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return F.arrow_udf(compute_fingerprints, "bigint")(
        sanitize_text(text).cast("binary")
    )


@frees_stages
def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``doc_id``, hexadecimal ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the minimum id in the
    connected component. Null and empty texts share fingerprint zero. Duplicate rows are preserved. Rows with null
    ids are linked as usual, and ``component_id`` is null only if every id in the component is null. Other columns
    are ignored. Empty input produces empty output.
    """
    return _assign_canonical_keys(docs, shingle_words, max_distance).select(
        "key.doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


@frees_stages
def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns regardless of name.

    The row with the lowest id is kept, with nulls last. Ties are broken by text hash, then by the other columns.
    The texts are shuffled once, after map-side deduplication.
    """
    members = _assign_canonical_keys(docs, shingle_words, max_distance)
    canonical_keys = materialize(
        members.filter(F.col("key") == F.col("leader")).select("key").distinct()
    )
    tiebreaker = F.to_json(F.col("document").dropFields("text"))
    return unnest_documents(
        top_n_per_group(nest_documents(docs), ["key"], [tiebreaker], 1).join(
            canonical_keys.hint("merge"), "key"
        )
    )


def _assign_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its group's canonical (minimum) key as ``leader``."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        docs.select(document_key().alias("key"), fingerprint)
    )
    distinct_fingerprints = doc_fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("leader")
    )
    return join_lookup(
        doc_fingerprints,
        merge_near_fingerprints(distinct_fingerprints, max_distance),
        "fingerprint",
    )


@frees_stages
def merge_near_fingerprints(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Assign each distinct ``fingerprint`` the minimum ``leader`` in its connected component of near duplicates."""
    nodes = materialize(distinct.withColumn("member", F.monotonically_increasing_id()))
    components = materialize(
        connected_members(
            _find_near_duplicate_links(
                nodes.select("member", "fingerprint"), max_distance
            )
        )
    )
    component_keys = (
        components.join(nodes, "member")
        .groupBy("component")
        .agg(F.min("leader").alias("least"))
    )
    member_keys = join_lookup(components, materialize(component_keys), "component")
    canonical_key = F.coalesce("least", "leader").alias("leader")
    return materialize(
        nodes.join(member_keys, "member", "left").select("fingerprint", canonical_key)
    )


@frees_stages
def _find_near_duplicate_links(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return ``group, member`` edges with the same connected components as all pairs within ``max_distance``."""
    bucketed = nodes.mapInArrow(
        partial(_assign_buckets, max_distance),
        "bucket bigint, member bigint, fingerprint bigint",
    )
    buckets = (
        union_by_name(_split_oversized_buckets(bucketed, max_distance))
        .groupBy("bucket")
        .agg(F.collect_list(F.struct("member", "fingerprint")).alias("members"))
    )
    verify = partial(_iter_verified_links, max_distance)
    return materialize(
        buckets.select("members").mapInArrow(verify, "group bigint, member bigint")
    )


def _split_oversized_buckets(
    bucketed: DataFrame, max_distance: int
) -> Iterator[DataFrame]:
    """Yield the rows of buckets with 2 to ``BUCKET_SIZE`` fingerprints, repeatedly splitting larger buckets.

    The bits that vary within an oversized bucket are assigned round-robin to ``max_distance + 1`` masks. By the
    pigeonhole principle, a near-duplicate pair matches on all bits of at least one mask, so it shares that mask's
    sub-bucket. Each split leaves fewer varying bits, which guarantees termination.
    """
    is_oversized = F.col("size") > BUCKET_SIZE
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    while True:
        bucketed = materialize(bucketed)
        bucket_stats = materialize(
            bucketed.groupBy("bucket")
            .agg(F.count("*").alias("size"), varying_bits)
            .filter("size > 1")
        )
        with_stats = stage(
            join_lookup(bucketed, bucket_stats, "bucket"),
            crowded=F.count_if(is_oversized),
        )
        yield with_stats.rows.filter(~is_oversized)
        if not with_stats.measures["crowded"]:
            return
        with_masks = with_stats.rows.filter(is_oversized).withColumn(
            "mask", F.explode(_split_bits_round_robin("varying", max_distance + 1))
        )
        sub_bucket = F.xxhash64(
            "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucketed = with_masks.select(
            sub_bucket.alias("bucket"), "member", "fingerprint"
        )


def _split_bits_round_robin(bits_col: str, num_masks: int) -> Column:
    """Distribute the set bits of ``bits_col`` round-robin across ``num_masks`` bitmasks."""
    set_bits = F.expr(
        f"filter(transform(sequence(0, 63), bit -> {bits_col} & shiftleft(1L, bit)), bit -> bit != 0)"
    )

    def build_mask(mask_index: int) -> Column:
        mask_bits = F.filter(set_bits, lambda _, index: index % num_masks == mask_index)
        return F.aggregate(
            mask_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array(*map(build_mask, range(num_masks)))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _assign_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, bucket_keys = compute_bucket_keys(
            batch["fingerprint"].to_numpy(), max_distance
        )
        yield batch.take(row_indices).add_column(0, "bucket", pa.array(bucket_keys))


def _iter_verified_links(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges linking each fingerprint that has a near duplicate in its buckets to its local component root."""
    for batch in batches:
        bucket_sizes = pc.list_value_length(batch["members"]).to_numpy()
        for bucket_slice in slice_by_size(bucket_sizes, _FINGERPRINT_BATCH_SIZE):
            members, fingerprints = (
                field.to_numpy()
                for field in batch["members"][bucket_slice].flatten().flatten()
            )
            pairs = members[
                _find_near_pairs(
                    fingerprints.view(np.uint64),
                    bucket_sizes[bucket_slice],
                    max_distance,
                )
            ]
            node_ids, endpoints = np.unique(pairs, return_inverse=True)
            roots = find_component_roots(endpoints.reshape(2, -1), len(node_ids))
            yield pa.record_batch({"group": node_ids[roots], "member": node_ids})


def _find_near_pairs(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return index pairs of near duplicates within contiguous buckets, comparing all buckets one offset at a time."""
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    indices, pairs = np.arange(len(fingerprints)), []
    for offset in count(1):
        indices = indices[indices + offset < bucket_ends[indices]]
        matches = indices[
            np.bitwise_count(fingerprints[indices] ^ fingerprints[indices + offset])
            <= max_distance
        ]
        pairs.append(np.stack([matches, matches + offset]))
        if not len(indices):
            return np.concatenate(pairs, axis=1)

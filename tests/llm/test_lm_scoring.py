"""Test context-tree weighting against its recursive definition, and the unigram baseline against token counts."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from castledger.llm import lm_scoring, queries
from castledger.llm.lm_scoring import score_documents
from tests.llm.corpora import TextGenerator, make_documents, edge_case_rows


def to_lowercase_bytes(text):
    return (text or "").encode().lower()


def bits_with_context(text, depth):
    """Yield ``(bit prefix within the byte, preceding bytes, bit)`` for each bit of the text and its end marker."""
    context = (255,) * depth
    for byte in to_lowercase_bytes(text) + b"\xff":
        bits = f"{byte:08b}"
        yield from (
            (bits[:position], context, int(bits[position])) for position in range(8)
        )
        context = (byte, *context[:-1])


def log_weighted(events, level=0):
    """Compute the log of the weighted probability of ``(context, bit)`` events from the recursive definition."""
    bit_counts = [0, 0]
    kt_log_prob = 0.0
    children = defaultdict(list)
    for context, bit in events:
        kt_log_prob += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
        if level < len(context):
            children[context[level]].append((context, bit))
    if not children:
        return kt_log_prob
    return np.logaddexp(
        kt_log_prob, sum(log_weighted(child, level + 1) for child in children.values())
    ) - math.log(2)


def reference_score(train_texts, text, depth):
    """Return the text's log10 probability, scoring each bit by how it alone would change the weighted probability."""
    trees = defaultdict(list)
    for prefix, context, bit in (
        event
        for train_text in train_texts
        for event in bits_with_context(train_text, depth)
    ):
        trees[prefix].append((context, bit))
    train_log_probs = defaultdict(
        float, {prefix: log_weighted(events) for prefix, events in trees.items()}
    )
    bit_log_probs = (
        log_weighted([*trees[prefix], event]) - train_log_probs[prefix]
        for prefix, *event in bits_with_context(text, depth)
    )
    return sum(bit_log_probs) / math.log(10)


def assert_matches_baseline(results, rows, is_held_out):
    tokens = [
        (doc_id, [*to_lowercase_bytes(text).split(), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token for doc_id, words in tokens if not is_held_out(doc_id) for token in words
    )
    total = counts.total()
    expected = [
        (
            (
                str(doc_id),
                is_held_out(doc_id),
                len(words),
                sum(word in counts for word in words),
                total,
            ),
            sum(
                math.log10((counts[word] + 1) / (total + len(counts) + 1))
                for word in words
            ),
        )
        for doc_id, words in tokens
    ]
    actual = sorted(((str(row.doc_id), *row[1:5]), row.base_score) for row in results)
    assert actual == [
        (exact_fields, pytest.approx(score, rel=1e-9))
        for exact_fields, score in sorted(expected)
    ]


@pytest.fixture(params=[None, 20], ids=["broadcast", "joined"])
def either_model_size(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(lm_scoring, "BROADCAST_GRAMS", request.param)
        monkeypatch.setattr(lm_scoring, "BROADCAST_WORDS", request.param)


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_match_reference_implementation(spark, depth, either_model_size):
    train_texts = ["abracadabra ABRA", "", "cadabra é abra", "aaaaaaaa", "b"]
    texts = [*train_texts, "abraxas", None, "é\x00😀"]
    results = sorted(
        score_documents(
            make_documents(spark, enumerate(texts)), F.col("doc_id") >= 5, depth
        ).collect()
    )
    assert [row.score for row in results] == pytest.approx(
        [reference_score(train_texts, text, depth) for text in texts]
    )
    assert results[5].bits_per_byte == pytest.approx(
        -results[5].score * math.log2(10) / 8
    )


def test_baseline_handles_edge_case_rows(spark, either_model_size, small_chunks):
    generator = TextGenerator()
    rows = [(doc_id, generator.text()) for doc_id in range(30)] + edge_case_rows()
    results = score_documents(
        make_documents(spark, rows), F.pmod("doc_id", F.lit(3)) == 1
    ).collect()
    assert_matches_baseline(
        results, rows, lambda doc_id: doc_id is not None and doc_id % 3 == 1
    )
    assert all(-math.inf < row.score < 0 for row in results)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    [row] = score_documents(
        make_documents(spark, [(1, "some text")]), F.lit(True)
    ).collect()
    assert (row.n_known, row.train_tokens, row.base_score, row.bits_per_byte) == (
        0,
        0,
        0,
        pytest.approx(8),
    )
    assert score_documents(make_documents(spark, []), F.lit(False)).collect() == []


def test_held_out_sample_documents_compress_far_below_their_byte_entropy(
    spark, medium_snapshot
):
    rows = (
        queries.dataset(spark, medium_snapshot, "documents")
        .select("doc_id", "text")
        .collect()
    )
    results = queries.language_model_scores(spark, medium_snapshot).collect()
    assert_matches_baseline(
        results, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    counts = np.array(
        list(Counter(b"".join(to_lowercase_bytes(text) for _, text in rows)).values())
    )
    entropy = -(counts * np.log2(counts / counts.sum())).sum() / counts.sum()
    assert (
        np.median([row.bits_per_byte for row in results if row.held_out])
        < 0.6 * entropy
    )

"""Test the block-max index against brute-force scoring, and leak detection on injected benchmark items."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from castledger.llm import decontamination, queries
from castledger.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_questions_and_answers,
)
from castledger.llm.wand import BlockMaxIndex
from tests.comparing import as_multiset
from tests.llm.corpora import TextGenerator, make_documents, edge_case_rows, table


def make_benchmark_items(spark, rows):
    return table(
        spark,
        rows,
        item_id=pa.int64(),
        question=pa.string(),
        answer=pa.string(),
        leaks=pa.string(),
    )


def reference_bm25_shares(entries):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean([len(entry) for entry in entries])
    for entry in entries:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        idf = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in entry
        }
        weights = {
            term: idf[term] * count * 2.2 / (count + length_norm)
            for term, count in Counter(entry).items()
        }
        yield {term: weight / sum(weights.values()) for term, weight in weights.items()}


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 1.0])
def test_search_returns_exactly_the_entries_above_threshold(threshold):
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 30, 300)
    terms = np.unique(rng.zipf(1.25, sizes.sum()) % 900, return_inverse=True)[1]
    entries = [part.tolist() for part in np.split(terms, np.cumsum(sizes)[:-1])]
    search_queries = [
        {*rng.choice(terms, rng.integers(1, 80)).tolist(), *entries[n][: n % 31]}
        for n in range(150)
    ]
    expected = {
        (query_id, entry_id): score
        for entry_id, shares in enumerate(reference_bm25_shares(entries))
        for query_id, query_terms in enumerate(search_queries)
        if (score := sum(shares[term] for term in query_terms & shares.keys()))
        >= threshold - 1e-6
    }
    index = BlockMaxIndex(np.repeat(np.arange(len(sizes)), sizes), terms, threshold)
    matches = index.search(
        *np.array(
            [
                (query_id, term)
                for query_id, query_terms in enumerate(search_queries)
                for term in query_terms
            ]
        ).T
    )
    assert len(matches) == len(expected) > 0
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in matches
    } == pytest.approx(expected)


@pytest.mark.parametrize("index_bytes", [8 << 20, 4000])
def test_detects_injected_items_and_ignores_hard_negatives(
    spark, index_bytes, monkeypatch, small_chunks
):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    generator = TextGenerator(1)
    items = [
        (item_id, generator.sentence(30), generator.sentence(15))
        for item_id in range(20)
    ]
    items += [(20, generator.sentence(400), "Yes."), (21, generator.sentence(8), None)]
    items += [(22, "地球绕太阳一周要多久？", "一年。")]
    item_texts = [f"{question} {answer or ''}" for _, question, answer in items]
    edited_text = " ".join(
        "changed" if position % 9 == 4 else word
        for position, word in enumerate(item_texts[4].split())
    )
    cases = [
        ({0}, item_texts[0]),
        ({1}, "“" + item_texts[1].upper().replace(" ", ",\n") + "”"),
        ({2}, items[2][1]),
        ({3}, items[3][2]),
        ({4}, edited_text),
        ({5, 6}, f"{item_texts[5]} {generator.text(2000)} {item_texts[6]}"),
        ({20}, " ".join(item_texts[20].split()[100:200])),
        ({21}, item_texts[21]),
        ({22}, f"他问{item_texts[22]}"),
        (set(), " ".join(sorted(item_texts[7].split()))),
        (set(), " ".join(item_texts[8].split()[:6]) + " Yes."),
    ]
    rows = [
        (doc_id, f"{generator.sentence(50)} {text} {generator.text()}")
        for doc_id, (_, text) in enumerate(cases)
    ]
    results = sorted(
        find_leaks(
            make_documents(spark, rows), make_benchmark_items(spark, items)
        ).collect()
    )
    assert [{leak.item_id for leak in row.leaks} for row in results] == [
        expected_ids for expected_ids, _ in cases
    ]
    assert [row.contaminated for row in results] == [
        bool(expected_ids) for expected_ids, _ in cases
    ]
    assert results[0].leaks == [(1.0, 0, 1.0, 1.0, 1.0, 50, 95)]
    assert [results[doc_id].leaks[0][3:5] for doc_id in (2, 3)] == [
        (1.0, 0.0),
        (0.0, 1.0),
    ]


def test_detects_item_at_every_offset(spark):
    generator = TextGenerator(2)
    item = generator.sentence(64)
    rows = [
        (
            offset,
            " ".join([*generator.words(offset), item, *generator.words(offset % 3)]),
        )
        for offset in range(200)
    ]
    exact_match_config = decontamination.LeakMatchConfig(min_share=1, min_overlap=1)
    results = find_leaks(
        make_documents(spark, rows),
        make_benchmark_items(spark, [(1, item, "")]),
        exact_match_config,
    ).collect()
    assert sorted((row.doc_id, *row.leaks[0][-2:]) for row in results) == [
        (offset, offset, offset + 64) for offset in range(200)
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = TextGenerator(3).sentence(20)
    items = make_benchmark_items(
        spark, [(None, item, None), (None, item, None), (1, None, None), (2, "?!", " ")]
    )
    docs = make_documents(
        spark, [*edge_case_rows(), (None, item), (1004, item), (1004, item)]
    )
    results = find_leaks(docs, items).collect()
    assert len(results) == docs.count()
    assert as_multiset(
        [(row.doc_id, len(row.leaks)) for row in results if row.leaks]
    ) == as_multiset([(None, 1), (1004, 1), (1004, 1)])
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns and as_multiset(clean_df) == as_multiset(
        make_documents(spark, edge_case_rows())
    )
    for non_matching_items in (items.limit(0), items.filter("item_id > 0")):
        assert drop_contaminated(docs, non_matching_items).count() == docs.count()
    assert find_leaks(docs.limit(0), items).collect() == []


def test_split_uses_last_sentence_as_answer(spark):
    texts = [(1, "It is 3.5 m. How far? Far."), (2, "Only this."), (3, None)]
    split_df = split_questions_and_answers(
        table(spark, texts, item_id=pa.int64(), text=pa.string())
    )
    assert sorted(split_df.collect()) == [
        (1, "It is 3.5 m. How far?", " Far."),
        (2, "Only this.", ""),
        (3, None, None),
    ]


def test_flags_only_sample_documents_that_quote_a_benchmark_item(
    spark, medium_snapshot
):
    items = [
        " ".join(row.text.split())
        for row in queries.dataset(spark, medium_snapshot, "benchmark").collect()
    ]
    docs = queries.dataset(spark, medium_snapshot, "documents").collect()
    texts = {row.doc_id: " ".join(row.text.split()) for row in docs}
    full_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    partial_match_ids = {
        i
        for i, text in texts.items()
        if any(item[:40] in text or item[-40:] in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, medium_snapshot).collect()
        if row.contaminated
    }
    assert set() < full_match_ids <= flagged_ids <= partial_match_ids

"""Test line deduplication against a brute-force pairwise reference implementation."""

import random
from itertools import combinations

import pytest

from castledger.llm import queries
from castledger.llm.line_dedup import drop_repeated_runs, deduplicate_lines
from castledger.sql import get_query_sql
from tests.comparing import as_multiset, open_snapshot
from tests.llm.corpora import TextGenerator, make_documents, edge_case_rows


def reference_line_dedup(rows, min_lines, min_words):
    """Find the matching run at each pair of line positions, and remove the later copy if it meets either threshold."""
    lines_by_doc = {doc_id: text.split("\n") for doc_id, text in sorted(rows)}
    non_blank_lines = {
        i: [(n, line.strip()) for n, line in enumerate(lines) if line.strip()]
        for i, lines in lines_by_doc.items()
    }
    suffixes = [
        (doc_id, lines[start:])
        for doc_id, lines in non_blank_lines.items()
        for start in range(len(lines))
    ]
    removed = {doc_id: set() for doc_id in lines_by_doc}
    for (_, earlier), (doc_id, later) in combinations(suffixes, 2):
        run = []
        for (_, earlier_line), (line_number, line) in zip(earlier, later):
            if earlier_line != line:
                break
            run.append((line_number, len(line.split())))
        if len(run) >= min_lines or sum(num_words for _, num_words in run) >= min_words:
            removed[doc_id].update(range(run[0][0], run[-1][0] + 1))
    return [
        (
            i,
            "\n".join(line for n, line in enumerate(lines) if n not in removed[i]),
            len(removed[i]),
            sorted(removed[i]),
        )
        for i, lines in lines_by_doc.items()
    ]


@pytest.mark.parametrize(
    ("min_lines", "min_words"), [(2, 1), (3, 8), (4, 100), (5, 12)]
)
def test_removes_later_duplicate_runs_in_full(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    generator = TextGenerator()
    line_pool = [
        generator.sentence(num_words) for num_words in (1, 1, 2, 3, 4, 5, 9)
    ] + ["", " \t"]
    rows = [
        (
            i,
            "\n".join(
                line + rng.choice(["", "\r"])
                for line in rng.choices(line_pool, k=i % 20)
            ),
        )
        for i in range(45)
    ]
    expected = reference_line_dedup(rows, min_lines, min_words)
    assert sum(row[2] for row in expected) > 20
    assert (
        sorted(
            map(
                tuple,
                deduplicate_lines(
                    make_documents(spark, rows), min_lines, min_words
                ).collect(),
            )
        )
        == expected
    )


def test_keeps_shared_passage_only_in_first_document(spark, as_if_large):
    generator = TextGenerator()
    passage = generator.sentence(51)
    greeting = generator.sentence(5)
    unique_lines = {
        doc_id: (generator.sentence(), generator.sentence()) for doc_id in range(150)
    }
    rows = [
        (doc_id, "\n".join([greeting, before, passage, after]))
        for doc_id, (before, after) in unique_lines.items()
    ]
    expected = {
        doc_id: "\n".join([greeting, *lines]) for doc_id, lines in unique_lines.items()
    } | dict(rows[:1])
    assert (
        dict(
            deduplicate_lines(make_documents(spark, rows))
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )


def test_preserves_edge_case_rows_and_drops_fully_duplicated_documents(spark):
    duplicate_text = TextGenerator(5).text(12)
    original_rows = [*edge_case_rows(), (7, duplicate_text)]
    docs = make_documents(
        spark, [*original_rows, (8, duplicate_text + "\n\n"), (None, duplicate_text)]
    )
    assert as_multiset(deduplicate_lines(docs).select("doc_id", "text")) == as_multiset(
        [*original_rows, (8, "\n"), (None, "")]
    )
    deduplicated_df = drop_repeated_runs(docs)
    assert deduplicated_df.columns == docs.columns and as_multiset(
        deduplicated_df
    ) == as_multiset(make_documents(spark, original_rows))


def test_deduplicates_many_identical_lines_within_a_document(spark):
    [row] = deduplicate_lines(
        make_documents(spark, [(1, "again\n" * 100_000 + "end")])
    ).collect()
    assert (row.text, row.n_removed) == ("again\nend", 99_999)


def test_handles_empty_input(spark):
    assert deduplicate_lines(make_documents(spark, [])).collect() == []


def test_matches_reference_sql_on_sample_corpus(spark, medium_snapshot):
    with open_snapshot(medium_snapshot) as connection:
        expected = sorted(
            connection.sql(get_query_sql(queries.deduplicated_lines)).fetchall()
        )
    assert any(row[2] for row in expected)
    assert (
        sorted(map(tuple, queries.deduplicated_lines(spark, medium_snapshot).collect()))
        == expected
    )

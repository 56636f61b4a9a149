"""Test the pipeline and CLI on a corpus with one kind of defect injected for each stage."""

import pyarrow as pa
import pytest

import corpus_pipeline
from castledger.llm.__main__ import main
from castledger.llm.queries import END_ID
from castledger.operators.stages import materialize
from castledger.session import DEFAULT_SETTINGS
from tests.comparing import as_multiset
from tests.llm.corpora import TextGenerator, make_documents, decode_token_ids, table
from tests.running import settings


def write_corpus(spark, folder, rows, labels, items):
    make_documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, doc_id=pa.int64(), quality=pa.int32()).write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, items, item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    generator = TextGenerator()
    clean_rows = [(doc_id, generator.text(8 + doc_id % 20)) for doc_id in range(60)]
    # Deliberately corrupted synthetic text.
    corrupted_rows = [
        (doc_id, "!! ".join(generator.words(80)).upper()) for doc_id in range(60, 80)
    ]
    passage = generator.sentence(60)
    item = generator.text(3)
    duplicate_text = generator.text()
    injected_rows = [
        (100, f"{generator.text()}\n{passage}"),
        (101, f"{passage}\n{generator.text()}"),
        (102, clean_rows[5][1]),
        (103, "  ".join(clean_rows[6][1].split(" "))),
        (104, f"{generator.text()} {item} {generator.text()}"),
        *[
            (105, duplicate_text),
            (105, duplicate_text),
            (None, generator.text()),
            (106, None),
            (107, ""),
        ],
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(0, 80, 2)]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        clean_rows + corrupted_rows + injected_rows,
        labels,
        [(1, item)],
    )


def test_each_stage_removes_only_its_target_defect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    dropped_ids, char_counts = {}, {}
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage_fn(spark, docs, corpus))
        assert (
            output_df.dtypes == docs.dtypes
            and output_df.filter("n_chars != length(text) OR key != 'mine'").isEmpty()
        )
        missing_ids = as_multiset(docs.select("doc_id")) - as_multiset(
            output_df.select("doc_id")
        )
        dropped_ids[name] = sorted(doc_id for (doc_id,) in missing_ids.elements())
        char_counts[name] = dict(output_df.select("doc_id", "n_chars").collect())
        docs = output_df
    assert dropped_ids == {
        "quality": [*range(60, 80), 106, 107],
        "line_dedup": [102],
        "near_dedup": [103, 105],
        "decontamination": [104],
    }
    assert [
        doc_id
        for doc_id, n_chars in char_counts["decontamination"].items()
        if n_chars != char_counts["quality"][doc_id]
    ] == [101]


def test_run_packs_remaining_documents_and_cleans_up_intermediate_stages(
    spark, corpus, encode, scratch_root
):
    pieces = corpus_pipeline.run(spark, corpus)
    assert as_multiset(pieces.filter("start = 0").select("doc_id")) == as_multiset(
        [(i,) for i in (*range(60), 100, 101, 105, None)]
    )
    assert len(scratch_root.glob("stage-*")) == 1

    clean_rows = (
        spark.read.parquet(f"{corpus}/documents.parquet")
        .filter("doc_id < 60")
        .collect()
    )
    token_ids_by_doc = {
        row.doc_id: decode_token_ids(row.ids)
        for row in pieces.filter("doc_id < 60").collect()
    }
    assert token_ids_by_doc == {
        row.doc_id: [*encode(row.text), END_ID] for row in clean_rows
    }


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )


def test_cli_writes_query_result(spark, corpus, tmp_path):
    with settings(spark, DEFAULT_SETTINGS):
        main(["benchmark_leaks", "--corpus", corpus, "--output", f"{tmp_path}/leaks"])
    assert spark.read.parquet(f"{tmp_path}/leaks").filter("contaminated").select(
        "doc_id"
    ).collect() == [(104,)]

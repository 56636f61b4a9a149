"""Test the accuracy of the quality and toxicity classifiers on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from castledger.llm import queries, toxicity
from castledger.llm.linear import (
    SparseMatrix,
    fit_calibration,
    fit_logistic,
    to_probabilities,
)
from castledger.llm.quality import (
    CoTrainingConfig,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from castledger.llm.toxicity import (
    ChainTrainingConfig,
    fit_chain,
    score_toxicity,
    build_seeded_categories,
)
from tests.comparing import as_multiset
from tests.llm.corpora import TextGenerator, make_documents, edge_case_rows, table


def make_labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32())


def to_sparse(dense):
    return SparseMatrix(*np.nonzero(dense), dense[dense != 0], dense.shape)


@pytest.fixture(scope="module")
def sample(spark, full_snapshot):
    """Return the sample documents, two thirds of the labels for training, and the held-out labels by ``doc_id``."""
    labels = queries.dataset(spark, full_snapshot, "labels")
    held_out = {row.doc_id: row for row in labels.filter("doc_id % 3 = 0").collect()}
    return (
        queries.dataset(spark, full_snapshot, "documents"),
        labels.filter("doc_id % 3 != 0"),
        held_out,
    )


def test_logistic_regression_recovers_weights_from_dense_and_sparse_features():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((300, 4)) * (rng.random((300, 4)) < 0.5)
    weights = rng.standard_normal((4, 2))
    for matrix in (features, to_sparse(features)):
        model = fit_logistic(
            matrix, to_probabilities(features @ weights + [0.5, -1]), penalty=1e-6
        )
        assert model.weights == pytest.approx(
            weights, abs=0.02
        ) and model.bias == pytest.approx([0.5, -1], abs=0.02)


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, (20_000, 1))
    calibration = fit_calibration(
        4 * log_odds + 2,
        (rng.random((20_000, 1)) < to_probabilities(log_odds)).astype(float),
    )
    assert (calibration.weights.item(), calibration.bias.item()) == pytest.approx(
        (0.25, -0.5), abs=0.04
    )


@pytest.mark.parametrize(("max_labelled", "accuracy"), [(20_000, 0.99), (150, 0.97)])
def test_quality_accuracy_on_held_out_labels(sample, max_labelled, accuracy):
    docs, labels, held_out = sample
    model = fit_quality_model(docs, labels, CoTrainingConfig(max_labelled=max_labelled))
    assert min(model.received.values()) > 0
    predictions = [
        row for row in score_quality(docs, model).collect() if row.doc_id in held_out
    ]
    y_true = np.array([held_out[row.doc_id].quality for row in predictions])
    assert np.mean([row.keep for row in predictions] == y_true) > accuracy
    for score_column in ("content_score", "metadata_score", "quality"):
        scores = np.array([row[score_column] for row in predictions])
        assert (
            abs(scores.mean() - y_true.mean()) < 0.05
            and np.mean((scores - y_true) ** 2) < y_true.var()
        )


def test_quality_filter_handles_edge_case_rows(spark, either_size, small_chunks):
    generator = TextGenerator()
    clean_rows = [(doc_id, generator.text(2 + doc_id % 30)) for doc_id in range(80)]
    # Deliberately corrupted synthetic text.
    corrupted_rows = [
        (doc_id, "$$$ ".join(generator.words(60)).upper()) for doc_id in range(80, 120)
    ]
    labels = [(doc_id, int(doc_id < 80), 0) for doc_id in range(0, 120, 2)] + [
        (None, 0, 0),
        (1, None, 0),
        (2, 0, 0),
    ]
    docs = make_documents(spark, clean_rows + corrupted_rows + edge_case_rows())
    model = fit_quality_model(docs, make_labels(spark, labels))
    scored = score_quality(docs, model).collect()
    assert as_multiset([row[:1] for row in scored]) == as_multiset(
        docs.select("doc_id")
    )
    assert [row.quality for row in scored if row.doc_id in (1001, 1002, 1003)] == [
        0,
        0,
        0,
    ]
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and as_multiset(
        filtered_df.select("doc_id")
    ) == as_multiset([row[:1] for row in scored if row.keep])
    assert {row.doc_id for row in filtered_df.collect()} & {
        *range(120),
        None,
        1004,
        1005,
    } == {*range(80), None, 1004, 1005}


@pytest.mark.parametrize("labels", [[], [(1004, 0, 0)]])
def test_non_blank_text_gets_neutral_quality_when_a_class_is_missing(spark, labels):
    docs = make_documents(spark, edge_case_rows())
    model = fit_quality_model(docs, make_labels(spark, labels))
    expected = [
        (doc_id, 0.5 if text and text.strip() else 0)
        for doc_id, text in edge_case_rows()
    ]
    assert as_multiset(
        score_quality(docs, model).select("doc_id", "quality")
    ) == as_multiset(expected)
    assert score_quality(docs.limit(0), model).collect() == []


def test_toxicity_precision_and_recall_on_held_out_labels(sample):
    docs, labels, held_out = sample
    chain = fit_chain(docs, labels, build_seeded_categories(F.col("toxic") == 1))
    flagged_ids = {
        row.doc_id for row in score_toxicity(docs, chain).collect() if row.is_toxic
    } & held_out.keys()
    toxic_ids = {doc_id for doc_id, row in held_out.items() if row.toxic}
    assert len(flagged_ids & toxic_ids) > 0.9 * len(toxic_ids) and len(
        flagged_ids & toxic_ids
    ) > 0.95 * len(flagged_ids)


def test_toxicity_precision_and_recall_with_small_training_set(sample):
    docs, labels, held_out = sample
    chain = fit_chain(
        docs,
        labels,
        build_seeded_categories(F.col("toxic") == 1),
        ChainTrainingConfig(max_labelled=400),
    )
    flagged_ids = {
        row.doc_id for row in score_toxicity(docs, chain).collect() if row.is_toxic
    } & held_out.keys()
    toxic_ids = {doc_id for doc_id, row in held_out.items() if row.toxic}
    assert len(flagged_ids & toxic_ids) > 0.8 * len(toxic_ids) and len(
        flagged_ids & toxic_ids
    ) > 0.95 * len(flagged_ids)


def test_feature_selection_limits_spurious_stems_from_long_toxic_documents(spark):
    generator = TextGenerator()
    # Toxic documents contain a made-up offensive word and are fifty times as long as the clean ones.
    rows = [
        (
            i,
            (
                f"{generator.text(100)} grumbo grumbos grumbolic"
                if i < 8
                else generator.text(2)
            ),
        )
        for i in range(808)
    ]
    labels = make_labels(spark, [(i, 1, int(i < 8)) for i, _ in rows])
    stems = fit_chain(
        make_documents(spark, rows), labels, {"toxic": F.col("toxic") == 1}
    ).stems.to_pylist()
    assert "grumbo" in stems and sum(not stem.startswith("gru") for stem in stems) < 200


def test_classifier_chain_uses_earlier_categories_as_features(spark, small_chunks):
    generator = TextGenerator()
    # The offensive words are made up. A document is labelled "both" if it contains one of each kind.
    flags = {doc_id: (doc_id % 3 == 0, doc_id % 4 == 0) for doc_id in range(600)}
    rows = [
        (i, f"{generator.text(3)} {'Grumbo!' * is_rude} {'snarlix' * is_mean}")
        for i, (is_rude, is_mean) in flags.items()
    ]
    label_rows = [(doc_id, *flags[doc_id]) for doc_id in range(400)]
    label_rows += [(None, True, True), (1001, None, None), (0, True, True)]
    labels = table(
        spark,
        label_rows,
        doc_id=pa.int64(),
        rude=pa.bool_(),
        mean=pa.bool_(),
        text=pa.int8(),
        fold=pa.int8(),
    )
    docs = make_documents(spark, rows + edge_case_rows())
    categories = {
        "rude": F.col("rude"),
        "mean": F.col("mean"),
        "both": F.col("rude") & F.col("mean"),
    }
    chain = fit_chain(docs, labels, categories, ChainTrainingConfig(max_labelled=300))

    assert (chain.links["both"].weights[-2:] > 1).all()
    expected = [
        (i, is_rude, is_mean, is_rude and is_mean, is_rude or is_mean)
        for i, (is_rude, is_mean) in flags.items()
    ]
    expected += [(doc_id, False, False, False, False) for doc_id, _ in edge_case_rows()]
    scored = score_toxicity(docs, chain).collect()
    assert as_multiset(
        [(row.doc_id, *(score > 0.5 for score in row[1:])) for row in scored]
    ) == as_multiset(expected)


def test_out_of_fold_predictions_do_not_leak_labels():
    y_true = (np.arange(60) % 2).astype(float)[:, None]
    folds = np.arange(60) % 3
    one_hot_features = to_sparse(np.eye(60))
    predictions = toxicity._predict_out_of_fold(
        one_hot_features, np.ones((4, 60)), np.zeros((60, 1)), y_true, folds
    )
    assert predictions == pytest.approx(0.5, abs=0.01)


@pytest.mark.parametrize("labels", [[], [(1004, 1, 0)]])
def test_flags_no_documents_without_toxic_training_examples(spark, labels):
    docs = make_documents(spark, edge_case_rows())
    chain = fit_chain(
        docs, make_labels(spark, labels), build_seeded_categories(F.col("toxic") == 1)
    )
    assert [row.is_toxic for row in score_toxicity(docs, chain).collect()] == [
        False
    ] * len(edge_case_rows())
    assert score_toxicity(docs.limit(0), chain).collect() == []

"""Detect licences with a trained paragraph classifier. Scanning uses only built-in Spark functions.

A multinomial logistic regression on a paragraph's unigrams and bigrams predicts the odds of each licence family
against *unknown*, calibrated on held-out paragraphs. A prediction is confirmed only if the paragraph also contains
most of the bigrams in one of that family's templates.

The vocabulary is built only from the licence texts, so the broadcast model doesn't grow with the corpus.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from castledger.llm.documents import bounded_sample, document_key
from castledger.llm.licence_texts import (
    FAMILIES,
    UNKNOWN,
    templates,
    generate_training_paragraphs,
)
from castledger.llm.linear import (
    LinearModel,
    SparseMatrix,
    fit_calibration,
    fit_logistic,
)
from castledger.operators.rows import with_pushdown_barrier
from castledger.operators.stages import stage_scope

# A paragraph ends at a blank line, or at a line break that follows the end of a sentence.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"
_WORD_BREAK = r"[^a-z0-9\p{L}]+"
# Unigrams and bigrams made up entirely of these words carry no signal.
_STOP_WORDS = "a an and are as at be by de for from in is it los of on or that the this to was with".split()
_L2_PENALTY = 0.1
_CALIBRATION_EVERY = 5


@dataclass(frozen=True)
class LicenceModel:
    """N-gram hashes (``grams``), a ``classifier`` with a weight row for each, and each template's family and bigrams."""

    grams: list[int]
    classifier: LinearModel
    templates: list[tuple[str, list[int]]]


def fit_licence_model(
    docs: DataFrame, per_family: int = 150, background_documents: int = 500
) -> LicenceModel:
    """Train the licence classifier on ``per_family`` synthetic notices for each family.

    Additional unknown-class examples come from a hash-based sample of at most ``background_documents`` rows of
    ``docs``, one paragraph each, excluding those that resemble a template. ``docs`` may be empty or have null texts.
    """
    spark = docs.sparkSession
    template_rows = _collect_ngram_sets(
        _create_literal_df(spark, templates(), "family string, paragraph string")
    )
    examples = _collect_ngram_sets(
        _create_literal_df(
            spark,
            generate_training_paragraphs(per_family),
            "family string, paragraph string",
        )
    )
    vocabulary = sorted(
        {ngram for row in [*template_rows, *examples] for ngram in row.grams}
    )
    ngram_to_idx = {ngram: idx for idx, ngram in enumerate(vocabulary)}
    template_bigrams = [
        (row.family, set(row.pairs)) for row in template_rows if row.pairs
    ]

    def resembles_template(row: Row) -> bool:
        known_ngrams = ngram_to_idx.keys() & row.grams
        return bool(known_ngrams) and any(
            2 * len(known_ngrams & bigrams) > len(bigrams)
            for _, bigrams in template_bigrams
        )

    with stage_scope():
        examples += [
            row
            for row in _collect_ngram_sets(
                _sample_background_paragraphs(docs, background_documents)
            )
            if not resembles_template(row)
        ]
    entries = [
        (row_idx, ngram_to_idx[ngram])
        for row_idx, row in enumerate(examples)
        for ngram in row.grams
        if ngram in ngram_to_idx
    ]
    features = SparseMatrix(
        *np.array(entries).T, np.ones(len(entries)), (len(examples), len(vocabulary))
    )
    targets = np.array(
        [[row.family == family for family in FAMILIES] for row in examples], float
    )
    is_holdout = np.arange(len(examples)) % _CALIBRATION_EVERY == 0
    classifier = fit_logistic(features[~is_holdout], targets[~is_holdout], _L2_PENALTY)
    calibration = fit_calibration(
        classifier.log_odds(features[is_holdout]), targets[is_holdout]
    )
    return LicenceModel(
        vocabulary,
        classifier.then(calibration),
        [(family, sorted(bigrams)) for family, bigrams in template_bigrams],
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, most likely confirmed ``licence`` with its ``probability``, and all ``findings``.

    A finding is a paragraph whose top ``family`` reaches ``min_probability``. It includes the zero-based ``paragraph``
    index, the ``probability``, the maximum ``containment`` over the family's templates, and a ``confirmed`` flag for
    whether that reaches ``min_containment``. Probability ties are resolved in favour of the earliest paragraph.

    With no confirmed finding, e.g. for null or empty text, the licence is ``unknown`` and its probability is null.
    Duplicate rows and null ids get no special handling. Other columns are ignored, and empty input returns no rows.
    """
    keyed_docs = with_pushdown_barrier(
        docs.select(document_key().alias("key"), "text"), "key"
    )
    paragraphs = keyed_docs.select(
        "key",
        F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias("number", "paragraph"),
    )
    predictions = _predict_families(paragraphs, model).filter(
        F.col("probability") >= min_probability
    )
    findings = _with_containment(predictions, model).withColumn(
        "confirmed", F.col("containment") >= min_containment
    )

    finding = F.struct(
        F.col("number").alias("paragraph"),
        "family",
        "probability",
        "containment",
        "confirmed",
    )
    best_finding = F.max(
        F.when(F.col("confirmed"), F.struct("probability", -F.col("number"), "family"))
    )
    findings_by_doc = findings.groupBy("key").agg(
        best_finding.alias("best"), F.sort_array(F.collect_list(finding)).alias("all")
    )
    return keyed_docs.join(findings_by_doc, "key", "left").select(
        "key.doc_id",
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("licence"),
        "best.probability",
        F.coalesce("all", F.array()).alias("findings"),
    )


def _predict_families(paragraphs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return each paragraph's in-vocabulary ``grams``, most likely ``family`` and its ``probability``.

    Paragraphs with no in-vocabulary n-grams are treated as unknown and omitted.
    """
    weight_rows = list(zip(model.grams, model.classifier.weights.round(4).tolist()))
    weights = _create_literal_df(
        paragraphs.sparkSession, weight_rows, "gram bigint, weights array<double>"
    )
    known_ngrams = (
        _extract_ngrams(paragraphs)
        .join(F.broadcast(weights.select("gram")), "gram", "left_semi")
        .groupBy("key", "number")
        .agg(F.sort_array(F.collect_set("gram")).alias("grams"))
    )
    logit_cols = [
        F.sum(F.col("weights")[idx]) + bias
        for idx, bias in enumerate(model.classifier.bias.tolist())
    ]
    scored = (
        known_ngrams.select("key", "number", F.explode("grams").alias("gram"))
        .join(F.broadcast(weights), "gram")
        .groupBy("key", "number")
        .agg(
            F.collect_list("gram").alias("grams"),
            F.array(*logit_cols).alias("log_odds"),
        )
        .withColumn("top", F.array_max("log_odds"))
    )
    softmax_denominator = F.aggregate(
        "log_odds",
        F.exp(-F.col("top")),
        lambda acc, logit: acc + F.exp(logit - F.col("top")),
    )
    family = F.element_at(
        F.lit(FAMILIES), F.array_position("log_odds", F.col("top")).cast("int")
    )
    return scored.select(
        "key",
        "number",
        "grams",
        family.alias("family"),
        (1 / softmax_denominator).alias("probability"),
    )


def _with_containment(predictions: DataFrame, model: LicenceModel) -> DataFrame:
    """Add ``containment``: the maximum fraction of template bigrams in the paragraph, over its family's templates."""
    template_rows = [
        (family, [bigrams for label, bigrams in model.templates if label == family])
        for family in FAMILIES
    ]
    templates_df = _create_literal_df(
        predictions.sparkSession,
        template_rows,
        "family string, templates array<array<bigint>>",
    )
    containments = F.transform(
        "templates",
        lambda bigrams: F.size(F.array_intersect(bigrams, "grams")) / F.size(bigrams),
    )
    return predictions.join(F.broadcast(templates_df), "family").withColumn(
        "containment", F.array_max(containments)
    )


def _extract_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Explode ``paragraph`` into hashed unigrams and bigrams (``gram``), with ``is_pair`` marking the bigrams."""
    other_cols = [name for name in paragraphs.columns if name != "paragraph"]
    normalized_text = F.replace(
        F.lower("paragraph"), F.lit("licence"), F.lit("license")
    )
    tokenized = paragraphs.select(
        *other_cols,
        F.array_remove(F.split(normalized_text, _WORD_BREAK), "").alias("words"),
    )
    next_words = F.slice("words", 2, F.size("words")).alias("following")
    word_pairs = with_pushdown_barrier(tokenized, "words").select(
        *other_cols, F.inline(F.arrays_zip("words", next_words))
    )
    is_content_word, next_is_content_word = (
        ~F.col(name).isin(_STOP_WORDS) for name in ("words", "following")
    )
    unigram = F.when(is_content_word, F.xxhash64("words"))
    bigram = F.when(
        F.col("following").isNotNull() & (is_content_word | next_is_content_word),
        F.xxhash64("words", "following"),
    )
    ngrams = word_pairs.select(
        *other_cols, F.posexplode(F.array(unigram, bigram)).alias("place", "gram")
    )
    return ngrams.select(*other_cols, (F.col("place") == 1).alias("is_pair"), "gram")


def _collect_ngram_sets(paragraphs: DataFrame) -> list[Row]:
    """Collect ``family``, ``grams`` and ``pairs`` per distinct paragraph of a bounded table, in deterministic order."""
    ngrams = _extract_ngrams(paragraphs.withColumn("identity", F.xxhash64("paragraph")))
    ngram_sets = ngrams.groupBy("identity", "family").agg(
        F.sort_array(F.collect_set("gram")).alias("grams"),
        F.collect_set(F.when(F.col("is_pair"), F.col("gram"))).alias("pairs"),
    )
    return sorted(ngram_sets.collect())


def _sample_background_paragraphs(docs: DataFrame, limit: int) -> DataFrame:
    """Sample one paragraph from each of at most ``limit`` documents as unknown-class examples."""
    sampled_docs = bounded_sample(
        docs.select("doc_id", "text"), F.xxhash64("doc_id", "text"), limit
    )
    paragraphs = F.split("text", _PARAGRAPH_BREAK)
    paragraph = F.get(paragraphs, F.pmod(F.hash("text"), F.size(paragraphs)))
    return sampled_docs.select(
        F.lit(UNKNOWN).alias("family"), paragraph.alias("paragraph")
    )


def _create_literal_df(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Embed a small table in the query plan as a literal. Unlike ``createDataFrame``, this needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    json_literal = F.lit(
        json.dumps([dict(zip(struct_type.names, row)) for row in rows])
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(json_literal, ArrayType(struct_type)))
    )

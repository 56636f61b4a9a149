"""A quality classifier trained by co-training (Blum and Mitchell, 1998).

One classifier uses a page's content features and another uses its metadata. In each round, both score all unlabelled
pages, and each passes its most confident predictions to the other as pseudo-labels. Both are then calibrated on
out-of-fold predictions, and a final logistic regression combines the two calibrated scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castledger.llm.batches import get_text_slices
from castledger.llm.documents import bounded_sample, sanitize_text
from castledger.llm.linear import (
    LinearModel,
    fit_calibration,
    fit_logistic,
    to_probabilities,
    smooth_targets,
)
from castledger.llm.quality_views import (
    VIEWS,
    to_feature_lists,
    extract_page_features,
    hash_tags_to_buckets,
)
from castledger.operators.joins import join_lookup
from castledger.operators.rows import top_n_per_group
from castledger.operators.stages import materialize, stage_scope

_NUM_FOLDS = 5
_L2_PENALTY = 1.0
# Lower bound on the standard deviation used for scaling, so near-constant features can't dominate.
_MIN_STDDEV = 0.1
_MAX_LABELS_PER_EXCHANGE = 1000
# The most confident pages are first ranked within this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 64
_NUM_FEATURES = max(view.stop for view in VIEWS.values())


@dataclass(frozen=True)
class CoTrainingConfig:
    """Configuration for co-training.

    Training starts from at most ``max_labelled`` labelled pages, sampled by hash, and runs for up to ``exchanges``
    rounds. In each round, a view pseudo-labels up to ``per_exchange`` pages, stratified by class, whose predicted
    class probability is at least ``confidence``. ``tags`` names the metadata columns.
    """

    tags: Sequence[str] = ("source", "lang")
    max_labelled: int = 20_000
    exchanges: int = 3
    per_exchange: int = 200
    confidence: float = 0.98

    def __post_init__(self) -> None:
        if (
            not 1 <= self.per_exchange <= _MAX_LABELS_PER_EXCHANGE
            or not 0.5 < self.confidence < 1
        ):
            raise ValueError(
                f"per_exchange must be 1 to {_MAX_LABELS_PER_EXCHANGE}, and confidence between 0.5 and 1"
            )


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view classifiers, their ``combination`` model, and the pseudo-label count each ``received``."""

    tags: Sequence[str]
    views: dict[str, LinearModel]
    combination: LinearModel
    received: dict[str, int]

    def scores(self) -> Column:
        """Return a struct column with each view's probability that the page is good, and the combined ``quality``."""
        field_names = [*(f"{name}_score" for name in VIEWS), "quality"]

        def score_batch(texts: pa.Array, tag_buckets: pa.Array) -> pa.Array:
            chunk_scores = [
                self._probabilities(
                    *extract_page_features(texts[chunk], tag_buckets[chunk])
                )
                for chunk in get_text_slices(texts)
            ]
            return pa.StructArray.from_arrays(
                list(np.concatenate(chunk_scores).T), field_names
            )

        return F.arrow_udf(
            score_batch, ", ".join(f"{name} double" for name in field_names)
        )(sanitize_text(), hash_tags_to_buckets(self.tags))

    def _probabilities(self, features: np.ndarray, has_words: np.ndarray) -> np.ndarray:
        view_log_odds = [
            model.log_odds(features[:, VIEWS[name]])
            for name, model in self.views.items()
        ]
        combined = self.combination.log_odds(np.hstack(view_log_odds))
        return (
            np.hstack(
                [to_probabilities(log_odds) for log_odds in (*view_log_odds, combined)]
            )
            * has_words[:, None]
        )


@dataclass(frozen=True)
class _TrainingSet:
    features: np.ndarray
    good: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _TrainingSet:
        features = (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _NUM_FEATURES)
        )
        return cls(
            features.astype(float), table["good"].to_numpy().astype(float)[:, None]
        )

    def __add__(self, other: _TrainingSet) -> _TrainingSet:
        return _TrainingSet(
            np.vstack([self.features, other.features]),
            np.vstack([self.good, other.good]),
        )

    def __getitem__(self, index: np.ndarray | slice) -> _TrainingSet:
        return _TrainingSet(self.features[index], self.good[index])

    def fit(self, view: str) -> LinearModel:
        features = self.features[:, VIEWS[view]]
        mean = features.mean(axis=0)
        stddev = np.maximum(features.std(axis=0), _MIN_STDDEV)
        scaler = LinearModel(np.diag(1 / stddev), -mean / stddev)
        return scaler.then(
            fit_logistic((features - mean) / stddev, self.good, _L2_PENALTY)
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Co-train on ``docs``, some of which have ``labels`` with columns ``doc_id, quality`` (1 for good, 0 for bad).

    Null labels and ids are ignored. Multiple labels for one id are resolved by majority vote, with ties counted as
    good. Pages are deduplicated by their features. If either class has no examples, the model predicts 0.5.
    """
    with stage_scope():
        pages = _get_distinct_page_features(docs, labels, config.tags)
        sample = bounded_sample(
            pages.dropna(subset="good"), F.col("page"), config.max_labelled
        )
        labelled = _TrainingSet.of(sample.toArrow().sort_by("page"))
        if len(np.unique(labelled.good)) < 2:
            return _build_neutral_model(config.tags)
        pseudo_labelled = _exchange_pseudo_labels(
            pages.filter(F.col("good").isNull()), labelled, config
        )

    view_models, view_log_odds = {}, []
    for name in VIEWS:
        out_of_fold_log_odds = _predict_out_of_fold(
            name, labelled, pseudo_labelled[name]
        )
        calibration = fit_calibration(out_of_fold_log_odds, labelled.good)
        view_models[name] = (
            (labelled + pseudo_labelled[name]).fit(name).then(calibration)
        )
        view_log_odds.append(calibration.log_odds(out_of_fold_log_odds))
    stacking_model = fit_logistic(
        np.hstack(view_log_odds), smooth_targets(labelled.good), _L2_PENALTY
    )
    return QualityModel(
        config.tags,
        view_models,
        stacking_model,
        {name: len(pseudo_labelled[name].good) for name in VIEWS},
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``content_score``, ``metadata_score``, ``quality`` and a ``keep`` flag for each row.

    ``keep`` is true when ``quality`` is at least ``threshold``. Text that is null or has no words scores 0. Duplicate
    rows and rows with null ids are scored normally. Only the text and tag columns affect the score, and empty input
    returns an empty result.
    """
    scored = docs.select(F.col("doc_id").cast("bigint"), model.scores().alias("scores"))
    return scored.select(
        "doc_id", "scores.*", (F.col("scores.quality") >= threshold).alias("keep")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``score_quality`` would keep, preserving all columns. No shuffle is needed."""
    return docs.filter(model.scores()["quality"] >= threshold)


def _get_distinct_page_features(
    docs: DataFrame, labels: DataFrame, tag_columns: Sequence[str]
) -> DataFrame:
    """Return the distinct ``features`` vectors, their hash as ``page``, and the ``good`` label (null if unlabelled)."""

    def extract_features(texts: pa.Array, tag_buckets: pa.Array) -> pa.Array:
        chunk_features = [
            extract_page_features(texts[chunk], tag_buckets[chunk])[0]
            for chunk in get_text_slices(texts)
        ]
        return to_feature_lists(np.concatenate(chunk_features))

    features = F.arrow_udf(extract_features, "array<float>")(
        sanitize_text(), hash_tags_to_buckets(tag_columns)
    ).alias("features")
    mean_labels = materialize(
        labels.groupBy("doc_id").agg(
            F.avg(F.col("quality").cast("double")).alias("share")
        )
    )
    features_with_labels = join_lookup(
        materialize(docs.select("doc_id", features)), mean_labels, "doc_id", "left"
    )
    pages = features_with_labels.groupBy("features").agg(
        (F.avg("share") >= 0.5).alias("good")
    )
    return materialize(pages.withColumn("page", F.xxhash64("features")))


def _exchange_pseudo_labels(
    unlabelled: DataFrame, labelled: _TrainingSet, config: CoTrainingConfig
) -> dict[str, _TrainingSet]:
    """Run the co-training rounds and return the pseudo-labelled examples each view received from the other."""
    pseudo_labelled = dict.fromkeys(VIEWS, labelled[:0])
    positive_rate = labelled.good.mean()
    # Cap the pseudo-labels so they don't overwhelm a small set of true labels.
    quota = min(config.per_exchange, math.ceil(len(labelled.good) / 10))
    for _ in range(config.exchanges):
        teachers = {
            name: (labelled + pseudo_labelled[name]).fit(name) for name in VIEWS
        }
        class_quota = F.ceil(
            quota * F.when(F.col("good"), positive_rate).otherwise(1 - positive_rate)
        )
        confident_pages = _select_most_confident_pages(
            unlabelled, teachers, config.confidence, quota
        )
        selected_pages = (
            confident_pages.filter(F.col("place") <= class_quota)
            .toArrow()
            .sort_by("page")
        )
        if not len(selected_pages):
            break
        new_examples, teacher_names = (
            _TrainingSet.of(selected_pages),
            selected_pages["teacher"].to_numpy(),
        )
        pseudo_labelled = {
            name: pseudo_labelled[name] + new_examples[teacher_names != name]
            for name in VIEWS
        }
        unlabelled = unlabelled.filter(
            ~F.col("page").isin(selected_pages["page"].to_pylist())
        )
    return pseudo_labelled


def _select_most_confident_pages(
    pages: DataFrame,
    teachers: dict[str, LinearModel],
    min_confidence: float,
    limit: int,
) -> DataFrame:
    """Return the most confident pages per ``teacher`` and predicted class ``good``, with their rank in ``place``."""

    def predict_log_odds(name: str, model: LinearModel) -> Column:
        view_features = F.slice("features", VIEWS[name].start + 1, len(model.weights))
        terms = F.zip_with(
            view_features,
            F.lit(model.weights[:, 0].copy()),
            lambda value, weight: value * weight,
        )
        log_odds = F.aggregate(
            terms, F.lit(float(model.bias[0])), lambda acc, term: acc + term
        )
        return F.struct(F.lit(name).alias("teacher"), log_odds.alias("log_odds"))

    predictions = pages.select(
        "page",
        "features",
        F.inline(F.array(*(predict_log_odds(*item) for item in teachers.items()))),
    )
    confident_predictions = predictions.filter(
        F.abs("log_odds") >= math.log(min_confidence / (1 - min_confidence))
    )
    candidates = confident_predictions.withColumns(
        {
            "good": F.col("log_odds") > 0,
            "merge_group": F.spark_partition_id() % _MERGE_GROUPS,
        }
    )
    confidence_order = [F.abs("log_odds").desc(), F.col("page")]
    partial_top_n = top_n_per_group(
        candidates, ["teacher", "good", "merge_group"], confidence_order, limit
    )
    return top_n_per_group(
        partial_top_n.drop("merge_group", "place"),
        ["teacher", "good"],
        confidence_order,
        limit,
    )


def _predict_out_of_fold(
    view: str, labelled: _TrainingSet, pseudo_labelled: _TrainingSet
) -> np.ndarray:
    """Return the view's log-odds for each labelled page, from a model fitted without that page's fold."""
    folds = np.arange(len(labelled.good)) % _NUM_FOLDS
    log_odds = np.zeros_like(labelled.good)
    for fold in np.unique(folds):
        model = (labelled[folds != fold] + pseudo_labelled).fit(view)
        log_odds[folds == fold] = model.log_odds(
            labelled.features[folds == fold, VIEWS[view]]
        )
    return log_odds


def _build_neutral_model(tag_columns: Sequence[str]) -> QualityModel:
    def build_zero_model(num_features: int) -> LinearModel:
        return LinearModel(np.zeros((num_features, 1)), np.zeros(1))

    view_models = {
        name: build_zero_model(view.stop - view.start) for name, view in VIEWS.items()
    }
    return QualityModel(
        tag_columns, view_models, build_zero_model(len(VIEWS)), dict.fromkeys(VIEWS, 0)
    )

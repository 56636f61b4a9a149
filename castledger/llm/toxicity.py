"""Toxicity categories predicted by a classifier chain (Read et al., 2009).

Each category has a linear model over word stems and the probabilities of the preceding categories. During training,
those probabilities are out-of-fold predictions, so each model learns how reliable they are on unseen text.

Stems are word prefixes, so inflected and invented forms are recognised in any language. Spark counts the stems and
selects those associated with toxic documents. This feature selection is also repeated with each fold held out.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castledger.llm.batches import (
    Words,
    sizes_to_offsets,
    lookup_indices,
    split_terms,
    iter_text_chunks,
)
from castledger.llm.documents import bounded_sample, select_id_and_text
from castledger.llm.linear import (
    LinearModel,
    SparseMatrix,
    fit_logistic,
    to_probabilities,
)
from castledger.operators.joins import get_shuffle_partitions
from castledger.operators.rows import with_pushdown_barrier, top_n_per_group
from castledger.operators.stages import materialize, stage_scope

# English seed words used to categorise documents that are already labelled toxic.
CATEGORY_SEEDS = {
    "insult": [
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ],
    "contempt": [
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ],
    "threat": [
        "beat",
        "destroy",
        "hurt",
        "kill",
        "murder",
        "shoot",
        "stab",
        "strangle",
    ],
}

_STEM_LENGTHS = range(3, 10)
_WORD_END = " "
_L2_PENALTY = 0.1
# Minimum ratio of a stem's frequency in toxic documents to its frequency in clean ones.
_MIN_LIFT = 2
_MIN_TOXIC_DOC_FREQUENCY = 2
# The empty stem matches every document and word, so its counts are the totals.
_EMPTY_STEM = ""
# Stems are counted in two units: documents containing the stem, and distinct words per document starting with it.
_COUNT_UNITS = ("documents", "words")
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ChainTrainingConfig:
    """Training settings for a classifier chain.

    Up to ``max_labelled`` labelled documents are sampled by hash and split into ``folds``. Up to ``max_stems`` stems
    are selected, each with a likelihood-ratio statistic of at least ``min_evidence``. The number of stems is further
    capped to keep the training matrix within ``max_entries``.
    """

    max_labelled: int = 20_000
    folds: int = 3
    max_stems: int = 10_000
    min_evidence: float = 15.0
    max_entries: int = 1_000_000

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError("out-of-fold predictions need at least two folds")


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain: the selected ``stems``, a ``scale`` per stem, and one model per category in chain order."""

    stems: pa.Array
    scale: np.ndarray
    links: dict[str, LinearModel]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities with one row per text and one column per category."""
        counts, dense_features = _extract_stem_features(texts, self.stems)
        stem_features = counts.scaled(self.scale)
        for model in self.links.values():
            dense_features = np.hstack(
                [
                    dense_features,
                    to_probabilities(
                        model.log_odds(stem_features.beside(dense_features))
                    ),
                ]
            )
        return dense_features[:, -len(self.links) :]


def build_seeded_categories(
    is_toxic: Column, seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS
) -> dict[str, Column]:
    """Derive category conditions from a binary ``is_toxic`` label and seed words.

    A toxic document belongs to every category for which it contains a seed word. The last category, ``toxic``, is the
    label itself, so it also covers documents that match no seed.
    """

    def contains_any(words: Sequence[str]) -> Column:
        return F.arrays_overlap(
            F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), F.lit(list(words))
        )

    return {
        **{name: is_toxic & contains_any(words) for name, words in seeds.items()},
        "toxic": is_toxic,
    }


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column],
    config: ChainTrainingConfig = ChainTrainingConfig(),
) -> ClassifierChain:
    """Train a chain in the order of ``categories``, which are conditions on a document's ``text`` and ``labels`` row.

    Rows with a null id or category are ignored. Rows are deduplicated by id, keeping the minimum text and the union
    of their categories. Near-duplicates with the same categories are also deduplicated, since all their words would
    otherwise look predictive. A category with no examples gets a probability near 0, even if there are no labels at all.
    """
    with stage_scope():
        sample = materialize(
            _sample_labelled_documents(docs, labels, categories, config)
        )
        stems, scales = _select_predictive_stems(sample, config)
        schema = "doc_id bigint, fold int, targets array<boolean>, size double, stems array<int>, values array<float>"
        table = (
            sample.mapInArrow(partial(_featurize_batches, stems), schema)
            .toArrow()
            .sort_by("doc_id")
        )
    if not len(table):
        always_negative_models = (
            LinearModel(np.zeros((1 + i, 1)), np.array([-np.inf]))
            for i in range(len(categories))
        )
        return ClassifierChain(
            stems, scales[-1], dict(zip(categories, always_negative_models))
        )

    columns, values, targets = (
        table[name].combine_chunks() for name in ("stems", "values", "targets")
    )
    coo_arrays = pc.list_parent_indices(columns), columns.flatten(), values.flatten()
    counts = SparseMatrix(
        *(array.to_numpy() for array in coo_arrays), (len(table), len(stems))
    )
    target_matrix = (
        targets.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(table), -1)
        .astype(float)
    )
    folds = table["fold"].to_numpy()
    dense_features = table["size"].to_numpy()[:, None]
    models = {}
    for name, target in zip(categories, np.hsplit(target_matrix, len(categories))):
        models[name] = fit_logistic(
            counts.scaled(scales[-1]).beside(dense_features), target, _L2_PENALTY
        )
        if len(models) < len(categories):
            dense_features = np.hstack(
                [
                    dense_features,
                    _predict_out_of_fold(counts, scales, dense_features, target, folds),
                ]
            )
    return ClassifierChain(stems, scales[-1], models)


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, one ``<category>_score`` per category, and ``is_toxic`` for each row.

    A document is toxic if any score reaches ``threshold``. Null text is scored as empty text. Duplicate rows and null
    ids are scored as usual, other columns are ignored, and empty input gives empty output. No shuffle is required.
    """
    score_columns = [f"{name}_score" for name in chain.links]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            scores = chain.predict(chunk["text"])
            columns = [chunk["doc_id"], *scores.T, scores.max(axis=1) >= threshold]
            yield pa.record_batch(columns, ["doc_id", *score_columns, "is_toxic"])

    schema = ", ".join(
        [
            "doc_id bigint",
            *(f"`{name}` double" for name in score_columns),
            "is_toxic boolean",
        ]
    )
    return select_id_and_text(docs).mapInArrow(score_batches, schema)


def _sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column],
    config: ChainTrainingConfig,
) -> DataFrame:
    """Return a deduplicated sample of ``doc_id, text, targets, fold``. Texts with the same MinHash share a fold."""
    labelled_ids = labels.select("doc_id").dropna().distinct()
    sampled_ids = F.broadcast(
        bounded_sample(labelled_ids, F.xxhash64("doc_id"), config.max_labelled)
    )
    texts = (
        select_id_and_text(docs)
        .join(sampled_ids, "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    repartitioned = texts.repartition(get_shuffle_partitions(docs), "doc_id")
    joined = repartitioned.join(
        labels.drop("text").join(sampled_ids, "doc_id"), "doc_id"
    )
    targets = F.array(
        *[F.bool_or(condition) for condition in categories.values()]
    ).alias("targets")
    sample = joined.groupBy("doc_id").agg(F.first("text").alias("text"), targets)
    fully_labelled = sample.filter(
        F.forall("targets", lambda target: target.isNotNull())
    )
    tokenized = with_pushdown_barrier(
        fully_labelled.withColumn("words", F.split("text", " ")), "words"
    )
    shingle_hashes = F.transform(
        "words", lambda _, i: F.xxhash64(F.slice("words", i + 1, _SHINGLE_WORDS))
    )
    with_signature = tokenized.select(
        "doc_id", "text", "targets", F.array_min(shingle_hashes).alias("signature")
    )
    deduplicated = top_n_per_group(
        with_signature, ["signature", "targets"], [F.col("doc_id")], 1
    )
    return deduplicated.select(
        "doc_id",
        "text",
        "targets",
        F.pmod(F.hash("signature"), config.folds).alias("fold"),
    )


def _select_predictive_stems(
    sample: DataFrame, config: ChainTrainingConfig
) -> tuple[pa.Array, np.ndarray]:
    """Return the stems that predict toxicity and their scales: one row per held-out fold, then one for all folds.

    Long documents contain many stems by chance, and a single document may contain many forms of a word. The evidence
    is therefore the geometric mean of a document-level and a word-level statistic. A scale is zero below
    ``min_evidence`` and otherwise grows with the evidence, so weakly supported stems are regularised more strongly.
    """
    cells = range(2 * config.folds)
    counts = materialize(_count_stems(sample, cells))
    totals = counts.filter(F.col("stem") == _EMPTY_STEM).first() or dict.fromkeys(
        counts.columns, 0
    )

    def compute_evidence(held_out_fold: int) -> Column:
        clean_cells, toxic_cells = (
            [cell for cell in cells[label::2] if cell // 2 != held_out_fold]
            for label in (0, 1)
        )

        def compute_statistic(unit: str) -> Column:
            class_totals = (
                float(sum(totals[f"{unit}_{cell}"] for cell in class_cells))
                for class_cells in (clean_cells, toxic_cells)
            )
            return _likelihood_ratio(
                _sum_cell_counts(unit, clean_cells),
                _sum_cell_counts(unit, toxic_cells),
                *class_totals,
            )

        meets_min_frequency = (
            _sum_cell_counts("documents", toxic_cells) >= _MIN_TOXIC_DOC_FREQUENCY
        )
        return F.when(
            meets_min_frequency,
            F.sqrt(compute_statistic("documents") * compute_statistic("words")),
        ).otherwise(0.0)

    fold_evidence = F.array(*map(compute_evidence, range(config.folds + 1))).alias(
        "evidence"
    )
    scored_stems = with_pushdown_barrier(
        counts.select(
            "stem", _sum_cell_counts("documents", cells).alias("holders"), fold_evidence
        ),
        "evidence",
    )
    max_evidence = F.array_max("evidence")
    ranked_stems = scored_stems.filter(max_evidence >= config.min_evidence).orderBy(
        max_evidence.desc(), "stem"
    )
    table = ranked_stems.limit(config.max_stems).toArrow()
    table = table.filter(np.cumsum(table["holders"].to_numpy()) <= config.max_entries)
    evidence = (
        table["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, config.folds + 1)
        .T
    )
    relative_evidence = evidence / evidence.max(axis=1, keepdims=True, initial=1)
    return table["stem"].combine_chunks(), np.where(
        evidence >= config.min_evidence, np.sqrt(relative_evidence), 0
    )


def _count_stems(sample: DataFrame, cells: range) -> DataFrame:
    """Count the stems shared by toxic documents, per unit and cell. A cell is one fold's clean or toxic subset."""
    with_cell = sample.select(
        "text",
        (2 * F.col("fold") + F.array_contains("targets", True).cast("int")).alias(
            "cell"
        ),
    )
    count_columns = [f"{unit}_{cell}" for unit in _COUNT_UNITS for cell in cells]
    schema = ", ".join(["stem string", *(f"{name} bigint" for name in count_columns)])
    partial_counts = with_cell.mapInArrow(
        partial(_count_stems_per_chunk, count_columns), schema
    )
    counts = partial_counts.groupBy("stem").agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
    return counts.filter(
        (F.col("stem") == _EMPTY_STEM)
        | (_sum_cell_counts("documents", cells[1::2]) >= _MIN_TOXIC_DOC_FREQUENCY)
    )


def _sum_cell_counts(unit: str, cells: Sequence[int]) -> Column:
    return reduce(add, [F.col(f"{unit}_{cell}") for cell in cells])


def _likelihood_ratio(
    clean_count: Column, toxic_count: Column, clean_total: float, toxic_total: float
) -> Column:
    """Return the G statistic of a stem's clean and toxic counts, or zero unless its lift exceeds ``_MIN_LIFT``."""

    def log_likelihood(successes: Column, trials: float) -> Column:
        outcomes = successes, trials - successes
        return reduce(
            add,
            [
                count * F.log(F.greatest(count, F.lit(1)) / max(trials, 1))
                for count in outcomes
            ],
        )

    per_class_log_likelihood = log_likelihood(
        clean_count, clean_total
    ) + log_likelihood(toxic_count, toxic_total)
    statistic = 2 * (
        per_class_log_likelihood
        - log_likelihood(clean_count + toxic_count, clean_total + toxic_total)
    )
    return F.when(
        toxic_count * clean_total > _MIN_LIFT * clean_count * toxic_total,
        F.abs(statistic),
    ).otherwise(0.0)


def _predict_out_of_fold(
    counts: SparseMatrix,
    scales: np.ndarray,
    dense_features: np.ndarray,
    target: np.ndarray,
    folds: np.ndarray,
) -> np.ndarray:
    """Predict each document's probability using stems selected and weights fitted on the other folds."""
    predictions = np.zeros_like(target)
    for fold in np.unique(folds):
        features = counts.scaled(scales[fold]).beside(dense_features)
        holdout_mask = folds == fold
        model = fit_logistic(
            features[~holdout_mask], target[~holdout_mask], _L2_PENALTY
        )
        predictions[holdout_mask] = to_probabilities(
            model.log_odds(features[holdout_mask])
        )
    return predictions


def _iter_stems_by_length(terms: Words) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """For each stem length, yield the distinct stems and each term's index into them (-1 if the term is too short)."""
    terminated_terms = pc.binary_join_element_wise(terms.vocabulary, _WORD_END, "")
    term_lengths = pc.utf8_length(terminated_terms).to_numpy()
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            terminated_terms.filter(term_lengths >= length), 0, length
        ).dictionary_encode()
        stem_indices = np.full(len(terminated_terms), -1)
        stem_indices[term_lengths >= length] = stems.indices.to_numpy()
        yield stems.dictionary, stem_indices


def _count_stems_per_chunk(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per chunk for ``_count_stems`` to aggregate."""
    num_cells = len(names) // len(_COUNT_UNITS)

    def build_count_batch(
        stems: pa.Array, bins: np.ndarray, word_counts: np.ndarray
    ) -> pa.RecordBatch:
        counts_by_unit = [
            np.bincount(bins, weights, len(stems) * num_cells).reshape(-1, num_cells)
            for weights in (None, word_counts)
        ]
        return pa.record_batch(
            [stems, *np.hstack(counts_by_unit).astype(np.int64).T], ["stem", *names]
        )

    for chunk in iter_text_chunks(batches):
        terms = _deduplicate_terms(split_terms(chunk["text"]))
        doc_cells = chunk["cell"].to_numpy()
        yield build_count_batch(pa.array([_EMPTY_STEM]), doc_cells, terms.per_text)
        for stems, stem_indices in _iter_stems_by_length(terms):
            rows, stem_codes, word_counts = _count_occurrences(
                terms, stem_indices, len(stems)
            )
            yield build_count_batch(
                stems, stem_codes * num_cells + doc_cells[rows], word_counts
            )


def _deduplicate_terms(terms: Words) -> Words:
    rows, codes, _ = _count_occurrences(
        terms, np.arange(len(terms.vocabulary)), len(terms.vocabulary)
    )
    return Words(
        terms.vocabulary, codes, rows, np.bincount(rows, minlength=len(terms.per_text))
    )


def _count_occurrences(
    terms: Words, feature_indices: np.ndarray, num_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text row, feature index) pairs and their counts, skipping terms with a negative index."""
    matched = np.flatnonzero((feature_indices >= 0)[terms.codes])
    pair_keys, counts = np.unique(
        terms.rows[matched] * num_features + feature_indices[terms.codes[matched]],
        return_counts=True,
    )
    return *np.divmod(pair_keys, max(num_features, 1)), counts


def _extract_stem_features(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[SparseMatrix, np.ndarray]:
    """Return log-scaled counts of the ``vocabulary`` stems in each text, and a column of log-scaled text lengths."""
    terms = split_terms(texts)
    occurrences = [
        _count_occurrences(
            terms,
            np.append(lookup_indices(vocabulary, stems), -1)[stem_indices],
            len(vocabulary),
        )
        for stems, stem_indices in _iter_stems_by_length(terms)
    ]
    rows, columns, counts = map(np.concatenate, zip(*occurrences))
    matrix = SparseMatrix(
        rows, columns, np.log1p(counts), (len(texts), len(vocabulary))
    )
    return matrix, np.log1p(terms.per_text / 100)[:, None]


def _featurize_batches(
    stems: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        counts, sizes = _extract_stem_features(chunk["text"], stems)
        order = np.argsort(counts.rows, kind="stable")
        offsets = sizes_to_offsets(np.bincount(counts.rows, minlength=len(chunk)))
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in ("doc_id", "fold", "targets")},
                "size": sizes[:, 0],
                "stems": pa.ListArray.from_arrays(
                    offsets, counts.columns[order].astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(
                    offsets, counts.values[order].astype(np.float32)
                ),
            }
        )

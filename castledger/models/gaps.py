"""Impute the scores and main genres missing from film messages.

A fifth of the films with a known value are held out from training and marked ``test``, so the predictions
of every run can be evaluated. Both models are tables of per-feature statistics joined to the films. They
grow with the number of people and words, and are never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castledger.functions.numbers import MAX_SCORE, MIN_SCORE, decade_of, is_valid_score
from castledger.models.fitting import fit_linear
from castledger.models.holdout import is_held_out
from castledger.operators.joins import join_lookup, get_shuffle_partitions
from castledger.operators.rows import drop_missing, union_by_name
from castledger.operators.stages import materialize, stage
from castledger.plans.parsing import parse_messages
from castledger.schemas import MOVIES_TOPIC

# Pseudo-count of average films used to shrink a feature's mean score towards the global mean.
SCORE_SHRINKAGE = 2.0
# Pseudo-count of films used to smooth a feature's genre counts towards the global genre distribution.
GENRE_SMOOTHING = 10.0
# Maximum number of genre counts to broadcast, taken from the most frequent features. The rest are shuffled.
BROADCAST_COUNTS = 500_000
# Approximate number of films per task when scoring genres.
FILMS_PER_TASK = 50_000


def get_latest_film_attributes(movie_messages: DataFrame) -> DataFrame:
    """Return the latest valid value of ``title``, ``year``, ``score`` and ``genre_id`` for every film, scored or not.

    The genre id is read only from messages with the expected field count, because that position holds
    the score when the fields are shifted.
    """

    def get_latest_value(name: str, is_valid: Column) -> Column:
        return F.max_by(name, F.when(is_valid, F.col("msg_offset"))).alias(name)

    is_well_formed = F.size("fields") == len(MOVIES_TOPIC.fields)
    return (
        drop_missing(parse_messages(movie_messages, MOVIES_TOPIC), "id")
        .groupBy("id")
        .agg(
            get_latest_value("title", F.col("title") != ""),
            get_latest_value("year", F.col("year") > 0),
            get_latest_value("score", is_valid_score(F.col("score"))),
            get_latest_value(
                "genre_id", is_well_formed & F.col("genre_id").isNotNull()
            ),
        )
    )


def _with_dataset_split(
    films: DataFrame, label: str, unlabelled_subset: str
) -> DataFrame:
    """Add ``subset`` (the dataset split) and ``known`` (the label for training rows, otherwise null)."""
    subset = (
        F.when(F.col(label).isNull(), unlabelled_subset)
        .when(is_held_out(F.col("id")), "test")
        .otherwise("train")
    )
    return films.withColumns(
        {"subset": subset, "known": F.when(subset == "train", F.col(label))}
    )


def _hash_features(feature_sources: dict[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Union the sources into ``id, kind, feature`` rows, where ``feature`` is a hash of the kind and its value."""
    return union_by_name(
        df.select("id", value.alias("value"))
        .dropna()
        .select(
            "id",
            F.lit(kind).alias("kind"),
            F.xxhash64(F.lit(kind), "value").alias("feature"),
        )
        for kind, (df, value) in feature_sources.items()
    )


def predict_scores(
    films: DataFrame, genres: DataFrame, directions: DataFrame, credits: DataFrame
) -> DataFrame:
    """Predict a score for each film in ``get_latest_film_attributes`` from its decade, genres, directors and cast.

    Features are target-encoded on the training films with leave-one-out means. A linear regression then
    combines each film's mean encoding per feature kind.
    """
    staged = stage(
        _with_dataset_split(films.drop("title"), "score", "unscored"),
        mean=F.avg("known"),
    )
    mean = staged.measures["mean"]
    mean = (MIN_SCORE + MAX_SCORE) / 2 if mean is None else mean
    films = staged.rows.withColumn("surplus", F.col("known") - mean)
    feature_sources = {
        "decade": (films, decade_of(F.col("year"))),
        "main_genre": (films, F.col("genre_id")),
        "genre": (genres, F.col("genre")),
        "director": (directions, F.col("director_id")),
        "actor": (credits, F.col("actor_id")),
    }
    features = materialize(
        join_lookup(
            _hash_features(feature_sources), films.select("id", "surplus"), "id"
        )
    )
    totals = features.groupBy("feature").agg(
        F.sum("surplus").alias("sum"), F.count("surplus").alias("count")
    )

    leave_one_out_sum = F.coalesce("sum", F.lit(0.0)) - F.coalesce(
        "surplus", F.lit(0.0)
    )
    leave_one_out_count = F.col("count") - F.col("surplus").isNotNull().cast("int")
    target_encoding = leave_one_out_sum / (leave_one_out_count + SCORE_SHRINKAGE)
    mean_encodings = [
        F.avg(F.when(F.col("kind") == kind, target_encoding)).alias(kind)
        for kind in feature_sources
    ]
    encodings = (
        join_lookup(features, totals, "feature").groupBy("id").agg(*mean_encodings)
    )
    encoded_films = materialize(
        films.join(encodings, "id", "left").fillna(0.0, list(feature_sources))
    )

    fit = fit_linear(
        encoded_films.dropna(subset=["surplus"]), list(feature_sources), "surplus"
    )
    predicted = F.least(
        F.greatest(mean + fit.prediction(), F.lit(MIN_SCORE)), F.lit(MAX_SCORE)
    )
    return encoded_films.select(
        "id", "subset", "score", predicted.alias("predicted_score")
    )


def predict_genre_ids(
    films: DataFrame, genres: DataFrame, directions: DataFrame
) -> DataFrame:
    """Predict a main genre for each film in ``get_latest_film_attributes``.

    The model is naive Bayes on title words, genres and directors. Counts are stored only for observed
    (feature, genre id) pairs, so any number of genre ids is supported.
    """
    staged = stage(
        _with_dataset_split(films.drop("year", "score"), "genre_id", "unlabelled"),
        known=F.count("known"),
    )
    films = staged.rows
    candidate = F.col("known").alias("candidate")
    prior = (F.count("*") / max(staged.measures["known"], 1)).alias("prior")
    candidates = stage(films.dropna(subset=["known"]).groupBy(candidate).agg(prior))
    priors = candidates.rows

    words = F.explode(
        F.array_distinct(
            F.regexp_extract_all(F.lower("title"), F.lit(r"[\p{L}\p{M}]+"), 0)
        )
    )
    feature_sources = {
        "word": (films, words),
        "genre": (genres, F.col("genre")),
        "director": (directions, F.col("director_id")),
    }
    features = materialize(
        join_lookup(
            _hash_features(feature_sources).drop("kind"),
            films.select("id", "known"),
            "id",
        )
    )
    counts = _count_genre_matches(
        features,
        candidates.count,
        max(get_shuffle_partitions(films), staged.count // FILMS_PER_TASK),
    )
    if candidates.count <= BROADCAST_COUNTS:
        counts_with_priors = counts.join(F.broadcast(priors), "candidate")
    else:
        counts_with_priors = join_lookup(counts, priors, "candidate")
    weight = F.log1p(F.col("count") / (GENRE_SMOOTHING * F.col("prior")))

    best_candidates = (
        counts_with_priors.groupBy("id", "candidate", "prior")
        .agg((F.log("prior") + F.sum(weight)).alias("merit"))
        .groupBy("id")
        .agg(F.max(F.struct("merit", "candidate")).alias("best"))
    )
    # Among genres with no matching features, only the one with the highest prior can be predicted.
    majority_class = priors.agg(
        F.max(F.struct(F.log("prior").alias("merit"), "candidate"))
    ).first()[0] or (None, None)
    options = F.col("best"), F.struct(*map(F.lit, majority_class))
    predicted = F.greatest(
        *(option.cast("struct<merit: double, candidate: bigint>") for option in options)
    )["candidate"]
    return films.join(best_candidates, "id", "left").select(
        "id", "subset", "genre_id", predicted.alias("predicted_genre_id")
    )


def _count_genre_matches(
    features: DataFrame, num_candidates: int, num_partitions: int
) -> DataFrame:
    """Return ``id, candidate, count``: for each feature of a film, the training films sharing it per genre id.

    A frequent feature occurs with nearly every candidate genre, so its counts must not be shuffled once per film.
    They are broadcast-joined, and all counts are exploded, only after the features are repartitioned by film.
    """
    genre_counts = (
        features.dropna(subset=["known"])
        .groupBy("feature", F.col("known").alias("candidate"))
        .count()
    )
    counts = F.collect_list(F.struct("candidate", "count")).alias("counts")
    feature_stats = materialize(
        genre_counts.groupBy("feature").agg(counts, F.sum("count").alias("uses"))
    )
    by_frequency = feature_stats.filter(F.col("uses") > 1).orderBy(
        F.desc("uses"), "feature"
    )
    top_features = F.broadcast(
        materialize(
            by_frequency.select("feature").limit(
                BROADCAST_COUNTS // max(num_candidates, 1)
            )
        )
    )
    common_counts = feature_stats.join(top_features, "feature", "left_semi").select(
        "feature", F.col("counts").alias("common_counts")
    )
    rare_counts = feature_stats.join(top_features, "feature", "left_anti").select(
        "feature", "counts"
    )
    return (
        join_lookup(features.select("id", "feature"), rare_counts, "feature", "left")
        .repartition(num_partitions, "id")
        .join(F.broadcast(common_counts), "feature", "left")
        .select("id", F.inline(F.coalesce("counts", "common_counts")))
    )

"""Tests that compare the models with reference solutions and check their accuracy on held-out data."""

from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from castledger.catalogue import Catalogue
from castledger.models import gaps, queries
from castledger.models.actor_types import cluster_actors
from castledger.models.fitting import fit_linear, fit_logistic
from castledger.queries import QUERIES
from castledger.schemas import MESSAGE_SCHEMA, MOVIES_TOPIC
from tests.comparing import run_sql, as_multiset
from tests.running import run_queries, count_shuffled_rows
from tests.samples import messages


@pytest.fixture(scope="module", params=["medium_snapshot", "large hostile_snapshot"])
def results(request):
    return run_queries(request, [name for name in QUERIES if hasattr(queries, name)])


@pytest.fixture
def folder(results):
    return results.folder


@pytest.fixture
def has_signal(folder, medium_snapshot):
    """Whether the snapshot has a learnable signal. The adversarial snapshot is random, so it has none."""
    return folder == medium_snapshot


def test_score_regression_matches_numpy_least_squares(results, folder):
    films = np.array(
        run_sql(
            folder,
            """SELECT 1, year - 2000, female_cast / cast_size, female_directors > 0, score
               FROM dated_films JOIN casts USING (id) JOIN crews USING (id)""",
        )
    )
    scale = np.abs(films[:, :4]).max(axis=0)
    coefficients = np.linalg.lstsq(films[:, :4] / scale, films[:, 4])[0] / scale
    terms = ["intercept", "year", "female_share", "female_directed"]
    expected = [
        (term, pytest.approx(value, rel=1e-8), len(films))
        for term, value in zip(terms, coefficients)
    ]
    assert list(map(tuple, results["score_regression"])) == expected


@pytest.mark.parametrize(
    "second", ["1 / 3", "id / 3 + 1"], ids=["constant", "collinear"]
)
def test_rank_deficient_fit_is_flagged_and_still_predicts(spark, second):
    df = spark.range(100, numPartitions=7).selectExpr(
        "id AS first", f"{second} AS second", "2 * id + 1 AS target"
    )
    model = fit_linear(df, ["first", "second"], "target")
    assert not model.unique
    assert df.agg(F.max(F.abs(model.prediction() - F.col("target")))).first()[0] < 1e-9


def assert_maximum_likelihood(x, successes, failures, fitted):
    """Assert that the residuals are orthogonal to 1 and x, which suffices because the log-likelihood is concave."""
    residuals = np.array(successes) - np.add(successes, failures) * fitted
    centered_x = np.array(x) - np.median(x)
    assert abs(residuals.sum()) < 1e-7
    assert abs(residuals @ centered_x) <= 1e-7 * (
        1 + np.abs(residuals) @ np.abs(centered_x)
    )


def test_forecast_extrapolates_maximum_likelihood_fit(results, folder):
    rows = sorted(results["forecast_female_share"])
    for occupation in ("actor", "director"):
        years, female_counts, male_counts = zip(
            *run_sql(
                folder,
                f"""SELECT year, count(*) FILTER (gender = 'F'), count(*) FILTER (gender = 'M') FROM people
                    WHERE source = 'raw_{occupation}s' AND year > 0 AND gender IN ('F', 'M') GROUP BY 1 ORDER BY 1""",
            )
        )
        observed = [
            (year, False, female / (female + male))
            for year, female, male in zip(years, female_counts, male_counts)
        ]
        forecast = [(years[-1] + horizon, True, None) for horizon in range(1, 11)]
        occupation_rows = [row for row in rows if row.occupation == occupation]
        assert [row[1:4] for row in occupation_rows] == observed + forecast

        fitted = np.array([row.fitted_share for row in occupation_rows])
        assert_maximum_likelihood(years, female_counts, male_counts, fitted[:-10])
        log_odds = np.log(fitted / (1 - fitted))
        all_years = np.array([row.year for row in occupation_rows])
        assert log_odds == pytest.approx(
            np.interp(all_years, all_years[[0, -1]], log_odds[[0, -1]])
        )


@pytest.mark.parametrize(
    "counts",
    [
        [],
        [(1, 5, 5)],
        [(1, 5, 0), (2, 5, 0)],
        [(1, 0, 5), (2, 5, 0)],
        [(1, 5, 0), (2, 3, 3), (3, 0, 5)],
    ],
    ids=["empty", "one year", "one outcome", "separated", "touching"],
)
def test_logistic_fit_returns_none_without_class_overlap(spark, counts):
    assert (
        fit_logistic(
            spark.createDataFrame(counts, "x long, hits long, misses long"),
            "x",
            "hits",
            "misses",
        )
        is None
    )


@pytest.mark.parametrize(
    "counts",
    [
        [(1990, 10, 90), (2000, 30, 70), (2010, 45, 55), (2**31 - 1, 1, 0)],
        [(1990, 10, 90), (2000, 30, 70), (2010, 45, 55), (2**31 - 1, 0, 1)],
        [(1990, 10, 90), (2000, 30, 70), (2010, 45, 55), (2**31 - 1, 500, 0)],
        [(1, 1, 100_000), (2, 5, 1), (50, 3, 0)],
    ],
    ids=["outlier with the trend", "outlier against it", "heavy outlier", "steep"],
)
def test_logistic_fit_converges_with_outliers_or_steep_slope(spark, counts):
    counts_df = (
        spark.createDataFrame(counts, "x long, hits long, misses long")
        .coalesce(1)
        .cache()
    )
    model = fit_logistic(counts_df, "x", "hits", "misses")
    assert_maximum_likelihood(
        *zip(*counts_df.withColumn("fitted", model.probability(F.col("x"))).collect())
    )


def expected_labels(folder, label_column, valid_condition, unlabelled_subset):
    return run_sql(
        folder,
        f"""SELECT id, CASE WHEN label IS NULL THEN '{unlabelled_subset}' WHEN id % 5 = 0 THEN 'test' ELSE 'train' END,
                   label
            FROM (SELECT id, arg_max({label_column}, msg_offset) FILTER ({valid_condition}) AS label
                  FROM movie_messages WHERE id IS NOT NULL GROUP BY id)""",
    )


def test_predicted_scores_beat_mean_baseline_on_test_set(results, folder, has_signal):
    rows = results["predict_missing_scores"]
    assert as_multiset([row[:3] for row in rows]) == as_multiset(
        expected_labels(folder, "score", "score BETWEEN 0 AND 10", "unscored")
    )
    assert all(0 <= row.predicted_score <= 10 for row in rows)
    if has_signal:
        train_mean = mean(row.score for row in rows if row.subset == "train")
        test_rows = [row for row in rows if row.subset == "test"]
        rmse = mean((row.predicted_score - row.score) ** 2 for row in test_rows) ** 0.5
        assert (
            rmse
            <= 0.9 * mean((train_mean - row.score) ** 2 for row in test_rows) ** 0.5
        )


def test_predicted_genres_beat_majority_class_baseline_on_test_set(
    results, folder, has_signal
):
    rows = results["predict_missing_genre_ids"]
    assert as_multiset([row[:3] for row in rows]) == as_multiset(
        expected_labels(folder, "genre_id", "len(f) = 5", "unlabelled")
    )
    class_counts = Counter(row.genre_id for row in rows if row.subset == "train")
    assert {row.predicted_genre_id for row in rows} <= class_counts.keys()
    if has_signal:
        test_rows = [row for row in rows if row.subset == "test"]
        accuracy = mean(row.predicted_genre_id == row.genre_id for row in test_rows)
        assert accuracy >= 0.2 + mean(
            row.genre_id == class_counts.most_common(1)[0][0] for row in test_rows
        )


@pytest.mark.parametrize("label", ["score", "genre_id"])
def test_predictions_do_not_depend_on_held_out_labels(spark, small_snapshot, label):
    catalogue = Catalogue(spark, small_snapshot)
    films_df = gaps.get_latest_film_attributes(
        catalogue.snapshot.messages(MOVIES_TOPIC)
    )
    relabelled_df = films_df.withColumn(
        label, F.when(F.col("id") % 5 == 0, 1).otherwise(F.col(label))
    )

    def predict(df):
        if label == "score":
            predictions_df = gaps.predict_scores(
                df, catalogue.genres, catalogue.directions, catalogue.credits
            )
        else:
            predictions_df = gaps.predict_genre_ids(
                df, catalogue.genres, catalogue.directions
            )
        return [row[-1] for row in predictions_df.orderBy("id").collect()]

    assert predict(relabelled_df) == pytest.approx(predict(films_df))


def test_genre_prediction_supports_hundreds_of_classes(spark):
    films_df = spark.range(8020).selectExpr(
        "id", "'A' AS title", "1999L AS year", "5.0D AS score", "id % 401 AS genre_id"
    )
    genres_df = films_df.select("id", F.col("genre_id").cast("string").alias("genre"))
    predictions_df = gaps.predict_genre_ids(
        films_df, genres_df, films_df.selectExpr("id", "id AS director_id")
    )
    test_rows = predictions_df.filter("subset = 'test'").collect()
    assert len(test_rows) == 1604 and all(
        row.predicted_genre_id == row.genre_id for row in test_rows
    )


def make_mixed_genre_movies(spark):
    """Build films where all 20 genre ids occur with one title token and every listed genre, a few per director."""
    films_df = spark.range(1500).selectExpr(
        "id",
        "'A' AS title",
        "1999L AS year",
        "5.0D AS score",
        "floor(sqrt(pmod(hash(id), 400))) AS genre_id",
    )
    return (
        films_df,
        films_df.selectExpr("id", "string(id % 3) AS genre"),
        films_df.selectExpr("id", "id % 401 AS director_id"),
    )


@pytest.mark.parametrize(
    "broadcast_counts", [0, 60, 10_000], ids=["none", "some", "all"]
)
def test_genre_prediction_uses_all_features_regardless_of_broadcast_limit(
    spark, monkeypatch, broadcast_counts
):
    monkeypatch.setattr(gaps, "BROADCAST_COUNTS", broadcast_counts)
    rows = gaps.predict_genre_ids(*make_mixed_genre_movies(spark)).collect()
    train_rows = [row for row in rows if row.subset == "train"]
    priors = {
        genre: count / len(train_rows)
        for genre, count in Counter(row.genre_id for row in train_rows).items()
    }
    feature_counts = Counter(
        (modulus, row.id % modulus, row.genre_id)
        for row in train_rows
        for modulus in (1, 3, 401)
    )

    def compute_log_score(film_id, genre):
        counts = np.array(
            [
                feature_counts[modulus, film_id % modulus, genre]
                for modulus in (1, 3, 401)
            ]
        )
        return (
            np.log(priors[genre])
            + np.log1p(counts / (gaps.GENRE_SMOOTHING * priors[genre])).sum()
        )

    assert sorted(row.id for row in rows) == list(range(1500))
    best_scores = [
        max(compute_log_score(row.id, genre) for genre in priors) for row in rows
    ]
    assert [
        compute_log_score(row.id, row.predicted_genre_id) for row in rows
    ] == pytest.approx(best_scores, rel=1e-12)


def test_genre_prediction_does_not_shuffle_every_film_genre_pair(
    spark, stage_shuffles, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    predictions_df = gaps.predict_genre_ids(*make_mixed_genre_movies(spark))
    assert max(count_shuffled_rows(predictions_df), *stage_shuffles) < 1500 * 10


@pytest.mark.parametrize("kinds", [1, 8])
def test_clustering_separates_rare_genres_at_high_cardinality(spark, kinds):
    common_df = spark.range(1000, 1000 + 255 * 10).selectExpr(
        "id", "concat('common', id % 255) AS genre"
    )
    rare_df = spark.range(5 * kinds).selectExpr(
        "id", "concat('rare', id DIV 5) AS genre"
    )
    credits_df = spark.range(15 * kinds).selectExpr(
        "id DIV 15 * 5 + id % 5 AS id", "id DIV 5 AS actor_id"
    )
    rows = cluster_actors(
        credits_df, common_df.union(rare_df), credits_df.select("actor_id").limit(0)
    ).collect()
    assert (
        len({(row.actor_id // 3, row.cluster) for row in rows})
        == len({row.cluster for row in rows})
        == kinds
    )


def test_misaligned_score_field_is_not_parsed_as_genre_id(spark):
    messages_df = spark.createDataFrame(
        messages("1;One;Two;2001;6.5;3\n", "2;A;1999;7;4\n", "2;B;;;\n"), MESSAGE_SCHEMA
    )
    assert as_multiset(gaps.get_latest_film_attributes(messages_df)) == as_multiset(
        [(1, "One", None, None, None), (2, "B", 1999, 7.0, 4)]
    )


def test_actor_clusters_are_compact_and_converged(results, folder, has_signal):
    rows = results["cluster_actors_by_genre"]
    eligible_actors_sql = """SELECT actor_id, count(DISTINCT id) AS films, actor_id IN (SELECT actor_id FROM female_actors)
                 FROM credits JOIN genres USING (id) GROUP BY actor_id HAVING films >= 5"""
    assert as_multiset([row[:3] for row in rows]) == as_multiset(
        run_sql(folder, eligible_actors_sql)
    )
    assert {row.cluster for row in rows} == set(range(8))

    counts = Counter(
        run_sql(folder, "SELECT actor_id, genre FROM credits JOIN genres USING (id)")
    )
    genres = sorted({genre for _, genre in counts})
    profiles = np.array(
        [[counts[row.actor_id, genre] for genre in genres] for row in rows], dtype=float
    )
    profiles /= profiles.sum(axis=1, keepdims=True)
    clusters = np.array([row.cluster for row in rows])
    distances = np.array(
        [
            ((profiles - profiles[clusters == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(8)
        ]
    )
    assert (distances.argmin(axis=0) == clusters).mean() >= 0.95
    if has_signal:
        assert (
            distances[clusters, np.arange(len(rows))].sum()
            <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
        )


def test_recommendations_are_novel_complete_and_beat_popularity_baseline(
    results, folder, has_signal
):
    from_clause = (
        "FROM directions JOIN credits USING (id) JOIN female_actors USING (actor_id)"
    )
    pairs = set(run_sql(folder, f"SELECT director_id, actor_id {from_clause}"))
    test_pairs = {pair for pair in pairs if sum(pair) % 5 == 0}
    train_pairs = pairs - test_pairs
    production_pairs = {
        (director, actor) for director, _, actor in results["recommend_female_actors"]
    }
    assert production_pairs and not production_pairs & pairs
    actors_by_popularity = [
        actor
        for actor, _ in Counter(sorted(actor for _, actor in train_pairs)).most_common()
    ]

    recommendations = defaultdict(list)
    for director, rank, actor in sorted(results["rehearse_recommendations"]):
        recommendations[director].append(actor)
        assert rank == len(recommendations[director])
    assert recommendations.keys() == {director for director, _ in train_pairs}

    hits = baseline_hits = 0
    for director, actors in recommendations.items():
        candidates = [
            actor
            for actor in actors_by_popularity
            if (director, actor) not in train_pairs
        ]
        assert set(actors) <= set(candidates) and len(set(actors)) == len(
            actors
        ) == min(10, len(candidates))
        hits += sum((director, actor) in test_pairs for actor in actors)
        baseline_hits += sum(
            (director, actor) in test_pairs for actor in candidates[:10]
        )
    if has_signal:
        assert hits >= 1.5 * baseline_hits

"""Tests that compare sketch-based estimates with exact results."""

import pytest
from pyspark.sql import functions as F

from castledger.reports.sketches import frequent_roles
from tests.comparing import run_sql
from tests.running import run_queries


@pytest.fixture(scope="module", params=["full_snapshot", "large hostile_snapshot"])
def results(request):
    return run_queries(
        request,
        ["approx_distinct_actors", "approx_score_quantiles", "approx_frequent_roles"],
    )


@pytest.fixture
def folder(results):
    return results.folder


def test_distinct_actors(results, folder):
    exact = run_sql(
        folder,
        """SELECT genre, year, count(DISTINCT actor_id), count(DISTINCT w.actor_id)
           FROM credits JOIN dated_genres USING (id) LEFT JOIN female_actors w USING (actor_id)
           GROUP BY genre, ROLLUP (year)""",
    )
    rows = results["approx_distinct_actors"]
    estimates = {row[:2]: row[2:] for row in rows}
    assert len(rows) == len(exact)
    for row in exact:
        assert estimates[row[:2]] == pytest.approx(row[2:], rel=0.03, abs=2)


def test_score_quantiles(results, folder):
    scores_by_genre = dict(
        run_sql(
            folder,
            "SELECT genre, list(score) FROM films JOIN genres USING (id) GROUP BY genre",
        )
    )
    rows = sorted(results["approx_score_quantiles"])
    assert [row[:2] for row in rows] == [
        (genre, level)
        for genre in sorted(scores_by_genre)
        for level in (5, 25, 50, 75, 95)
    ]
    assert rows == sorted(rows, key=lambda row: (row.genre, row.score))
    for genre, percentile, film_count, score in rows:
        scores = scores_by_genre[genre]
        assert film_count == len(scores) and score in scores
        assert (
            100 * sum(other < score for other in scores)
            <= (percentile + 1) * film_count
        )
        assert (
            100 * sum(other <= score for other in scores)
            >= (percentile - 1) * film_count
        )


def test_frequent_roles(results, folder):
    exact = dict(
        run_sql(
            folder,
            "SELECT folded(role) AS name, count(*) FROM roles WHERE name <> '' GROUP BY name",
        )
    )
    total = sum(exact.values())
    estimates = dict(results["approx_frequent_roles"])
    assert estimates.keys() >= {
        role for role, count in exact.items() if count >= 0.005 * total
    }
    for role, estimate in estimates.items():
        assert (
            exact[role] >= 0.004 * total
            and abs(estimate - exact[role]) <= 0.001 * total
        )


def test_frequent_roles_at_threshold_boundaries_with_high_cardinality(spark):
    bucket = F.col("id") % 1000
    role = F.when(bucket < 5, "just in").when(
        (bucket < 9) & (F.col("id") > 1000), "just out"
    )
    roles_df = spark.range(1_000_000, numPartitions=20).select(
        role.otherwise(F.col("id").cast("string")).alias("role")
    )
    assert dict(frequent_roles(roles_df).collect()) == {
        "just in": pytest.approx(5000, abs=1000)
    }

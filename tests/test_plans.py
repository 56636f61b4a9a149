"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from castledger.catalogue import Catalogue
from castledger.plans.cleaning import clean_people, female_count
from castledger.queries import QUERIES
from castledger.reports import queries as reports

LAZY_REPORTS = [
    "female_cast_by_genre_decade",
    "casting_by_director_gender",
    "top_female_actors_per_year",
    "actor_careers",
    "top_roles_by_gender",
    "approx_distinct_actors",
    "orphan_references",
    "number_parse_audit",
]


@pytest.fixture
def final_plan(capsys, configure):
    """Return a function that executes a DataFrame and returns its final adaptive (AQE) plan."""
    configure("spark.sql.maxMetadataStringLength", 1000)

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def catalogue(spark, small_snapshot):
    return Catalogue(spark, small_snapshot)


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def test_female_count_reads_two_columns_and_shuffles_once(catalogue, final_plan):
    plan = final_plan(
        female_count(catalogue.snapshot.raw_directors, catalogue.snapshot.raw_actors)
    )
    assert plan.count("ReadSchema: struct<gender:string,year:string>") == 2
    assert plan.count("EqualTo(gender,F)") == 2
    assert count_shuffles(plan) == 1 and "Join" not in plan


def test_cleaning_needs_no_shuffle(catalogue, final_plan):
    assert count_shuffles(final_plan(clean_people(catalogue.snapshot.raw_actors))) == 0


def test_message_is_split_once_when_filtering_on_multiple_fields(catalogue, final_plan):
    plan = final_plan(catalogue.castings.filter(F.col("actor_id") > 0))
    assert plan.count("split(") == 1
    assert "ReadSchema: struct<value:binary>" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, small_snapshot, final_plan):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        final_plan(reports.top_films_per_genre(spark, small_snapshot)),
    )


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_large_inputs_are_scanned_once_and_stay_in_the_jvm(
    spark, small_snapshot, as_if_large, final_plan, name
):
    plan = final_plan(QUERIES[name](spark, small_snapshot))
    assert set(Counter(re.findall(r"FileScan .*/(\w+)\.parquet", plan)).values()) == {1}
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)

"""Tests that skew-aware joins match a plain join and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from castledger.operators.joins import (
    fits_broadcast,
    join_in_tiles,
    join_lookup,
    repeated_lookups,
)
from castledger.operators.stages import materialize
from tests.comparing import as_multiset


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows share one key, a sixth have a null key, and the rest span 20 keys."""
    key = F.when(F.col("id") < 400, 0).when(F.col("id") < 1000, F.col("id") % 20 + 1)
    return materialize(
        spark.range(1200).select(key.alias("key"), F.col("id").alias("fact"))
    )


@pytest.fixture
def lookup(spark):
    rows = [
        (0, "hot"),
        (0, "hot again"),
        (None, "keyless"),
        (99, "unused"),
        *[(key, "warm") for key in range(5, 21)],
    ]
    return materialize(spark.createDataFrame(rows, "key long, label string"))


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(facts, lookup, either_size, how):
    assert as_multiset(join_lookup(facts, lookup, "key", how)) == as_multiset(
        facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_handles_small_input_and_large_lookup(spark, facts, how):
    large_df = spark.range(5, 3_000_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("label")
    )
    assert not fits_broadcast(large_df)
    assert as_multiset(join_lookup(facts, large_df, "key", how)) == as_multiset(
        facts.join(large_df.filter("key < 100"), "key", how)
    )


def test_tiled_join_matches_plain_join(facts, either_size):
    right_df = facts.filter(F.col("fact") % 7 == 0).toDF("key", "other")
    assert as_multiset(join_in_tiles(facts, right_df, "key")) == as_multiset(
        facts.join(right_df, "key")
    )


def test_repeated_lookups_match_plain_join(facts, either_size):
    with repeated_lookups(facts, "key") as join:
        for agg_expr in (F.min("fact"), F.max("fact")):
            agg_df = facts.groupBy("key").agg(agg_expr.alias("total"))
            assert as_multiset(join(agg_df)) == as_multiset(facts.join(agg_df, "key"))


def test_hot_key_is_split_across_partitions(facts, lookup, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", 16)
    assert largest_partition_fraction(facts.join(lookup, "key", "left")) >= 0.5
    assert largest_partition_fraction(join_lookup(facts, lookup, "key", "left")) < 0.2
    assert (
        largest_partition_fraction(
            join_in_tiles(facts, facts.toDF("key", "other"), "key")
        )
        < 0.1
    )


def test_hot_keys_are_detected_at_default_thresholds(spark, lookup, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = spark.range(600_000).select(F.shiftright("id", 30).alias("key"), "id")
    assert largest_partition_fraction(join_lookup(skewed_df, lookup, "key")) < 0.3
    assert largest_partition_fraction(join_in_tiles(lookup, skewed_df, "key")) < 0.3


def test_broadcast_requires_known_size_within_threshold(spark, lookup, configure):
    assert fits_broadcast(lookup)
    assert not fits_broadcast(spark.range(10**9))
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    assert not fits_broadcast(lookup)

"""Estimates from mergeable sketches, for metrics whose exact computation would shuffle most of the input."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castledger.catalogue import with_female_flag

# 2**14 buckets give a standard error of 0.8%. A low-cardinality sketch is much smaller, and nearly exact.
DISTINCT_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# With this many counters, the error of a frequent-items sketch is below 0.05% of the total item count.
ROLE_COUNTERS = 10_000
# Per-task sketches are merged in this many groups first, so that no single task has to merge them all.
MERGE_GROUPS = 512


def distinct_actors(
    credits: DataFrame, dated_genres: DataFrame, female_actors: DataFrame
) -> DataFrame:
    """Estimate distinct actor and female actor counts per genre and year. A null year means all years.

    Builds HyperLogLog sketches once per film and merges them, so the genre join does not fan out the credits.
    """
    sketch_cols = ("actors", "female_actors")
    film_sketches = (
        with_female_flag(credits, female_actors, "actor_id", hot_keys=True)
        .groupBy("id")
        .agg(
            F.hll_sketch_agg("actor_id", DISTINCT_PRECISION).alias("actors"),
            F.hll_sketch_agg(
                F.when(F.col("female"), F.col("actor_id")), DISTINCT_PRECISION
            ).alias("female_actors"),
        )
    )
    return (
        film_sketches.join(dated_genres, "id")
        .groupingSets([["genre", "year"], ["genre"]], "genre", "year")
        .agg(
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ]
        )
    )


def score_quantiles(
    films: DataFrame,
    genres: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Return each genre's film count and approximate score percentiles, without interpolation."""
    quantiles = F.percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    score_by_percentile = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<bigint>"), "scores"
    )
    return (
        films.join(genres, "id")
        .groupBy("genre")
        .agg(F.count("*").alias("films"), quantiles.alias("scores"))
        .select(
            "genre",
            "films",
            F.explode(score_by_percentile).alias("percentile", "score"),
        )
        .select("genre", "percentile", "films", "score")
    )


def frequent_roles(roles: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every role that occurs in at least ``min_share`` of the rows, with its approximate count.

    Runs in a single pass without shuffling rare names. Roles just below the threshold may be included.
    """
    share_threshold = 0.9 * min_share
    num_counters = F.lit(max(ROLE_COUNTERS, math.ceil(50 / min_share)))
    sketch = F.call_function("approx_top_k_accumulate", F.col("role"), num_counters)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_roles = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / share_threshold))
    )
    return (
        roles.withColumn(
            "merge_group", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))
        )
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
        # Spark fails when combining zero sketches. Group by a constant so that empty input yields no rows.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(F.inline(top_roles).alias("role", "messages"), "total")
        .filter(F.col("messages") >= share_threshold * F.col("total"))
        .drop("total")
    )

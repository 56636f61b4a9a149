"""Cluster actors by the genres of their films."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castledger.catalogue import with_female_flag
from castledger.operators.joins import join_lookup
from castledger.operators.ordering import add_global_row_number
from castledger.operators.stages import materialize, stage
from castledger.schemas import schema_of


def cluster_actors(
    credits: DataFrame,
    genres: DataFrame,
    female_actors: DataFrame,
    num_clusters: int = 8,
    min_films: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Assign a k-means ``cluster`` to each actor with at least ``min_films`` films that have a genre.

    An actor's profile is their film count per genre, normalised to sum to 1.
    """
    profile_hash = F.xxhash64("features")
    profiles = stage(
        build_genre_profiles(credits, genres, min_films),
        differ=F.min(profile_hash) < F.max(profile_hash),
    )
    if profiles.measures["differ"]:
        clustered = (
            KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.002)
            .fit(profiles.rows)
            .transform(profiles.rows)
        )
    else:
        clustered = profiles.rows.withColumn("prediction", F.lit(0))
    actors = clustered.select(
        "actor_id", "films", F.col("prediction").cast("bigint").alias("cluster")
    )
    return with_female_flag(actors, female_actors, "actor_id").select(
        "actor_id", "films", "female", "cluster"
    )


def build_genre_profiles(
    credits: DataFrame, genres: DataFrame, min_films: int
) -> DataFrame:
    """Return ``actor_id, films, features``, where ``features`` is a sparse vector with one share per genre."""
    genres = materialize(genres)
    numbered_genres = add_global_row_number(genres.select("genre").distinct(), "genre")
    vocabulary = stage(
        numbered_genres.select("genre", (F.col("row_no") - 1).alias("place"))
    )
    indexed_genres = join_lookup(genres, vocabulary.rows, "genre")
    film_genre_indices = indexed_genres.groupBy("id").agg(
        F.sort_array(F.collect_set("place")).alias("places")
    )

    counts = (
        join_lookup(credits, film_genre_indices, "id")
        .select("actor_id", F.posexplode("places").alias("nth", "place"))
        .groupBy("actor_id", "place")
        .agg(F.count("*").alias("count"), F.count_if(F.col("nth") == 0).alias("films"))
        .groupBy("actor_id")
        .agg(
            F.sum("films").alias("films"),
            F.sum("count").alias("total"),
            F.sort_array(F.collect_list(F.struct("place", "count"))).alias("counts"),
        )
    )
    shares = F.transform("counts.count", lambda count: count / F.col("total"))
    features = _sparse_vector(vocabulary.count, F.col("counts.place"), shares)
    return counts.filter(F.col("films") >= min_films).select(
        "actor_id", "films", features.alias("features")
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column. Spark has no built-in for this, so a JSON round trip avoids a Python UDF."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*[column.alias(name) for name, column in fields.items()]).alias(
        "vector"
    )
    return F.from_json(F.to_json(F.struct(vector)), schema_of(vector=VectorUDT()))[
        "vector"
    ]

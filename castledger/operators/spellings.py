"""Fuzzy matching of strings within edit distance 1, without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castledger.operators.joins import (
    find_hot_keys,
    join_in_tiles,
    join_lookup,
    get_shuffle_partitions,
)
from castledger.operators.rows import add_column_suffix
from castledger.operators.stages import materialize, stage

# Blocks of up to about this many entries are processed in one task. Larger (hot) blocks are spread across all tasks.
CROWDED_BLOCK = 50_000
# Target number of input characters per task, which determines how many deletion variants it sorts.
CHARS_PER_TASK = 1_000_000


def find_fuzzy_matches(entries: DataFrame) -> DataFrame:
    """Return pairs of IDs in the same block whose strings differ by at most one insertion, deletion or substitution.

    ``entries`` must have non-null ``id, block, text``. Returns ``id_a < id_b`` and their minimum ``distance``.
    Candidates are matched by hash, once per distinct spelling, and then verified against the original strings.
    """
    spelling_hash = F.xxhash64("block", "text")
    deduplicated = stage(
        entries.distinct(), letters=F.coalesce(F.sum(F.length("text") + 1), F.lit(0))
    )
    hashed_entries = deduplicated.rows.withColumn("spelling", spelling_hash)
    num_partitions = max(
        get_shuffle_partitions(entries),
        deduplicated.measures["letters"] // CHARS_PER_TASK,
    )
    candidates = materialize(_match_within_one_edit(hashed_entries, num_partitions))
    candidate_hashes = candidates.select(
        F.explode(F.array("spelling_a", "spelling_b")).alias("spelling")
    ).distinct()
    matched = materialize(
        join_lookup(hashed_entries, candidate_hashes, "spelling", "left_semi")
    )
    left_matches = join_lookup(
        add_column_suffix(matched, "a"), candidates, "spelling_a"
    )
    pairs = join_in_tiles(left_matches, add_column_suffix(matched, "b"), "spelling_b")
    return (
        pairs.filter(
            (F.col("id_a") != F.col("id_b")) & (F.col("block_a") == F.col("block_b"))
        )
        .withColumn(
            "distance", F.levenshtein("text_a", "text_b", threshold=1).cast("bigint")
        )
        .filter(F.col("distance") >= 0)
        .groupBy(
            F.least("id_a", "id_b").alias("id_a"),
            F.greatest("id_a", "id_b").alias("id_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def _match_within_one_edit(entries: DataFrame, num_partitions: int) -> DataFrame:
    """Return pairs of spellings one edit apart, plus a self-pair for each spelling shared by multiple IDs.

    Each string is indexed unchanged (``gap`` 0) and once per single-character deletion. Two strings differ by a
    substitution exactly when their variants match with the same gap, and by an insertion when one of the matching
    variants is unchanged. The joins thus yield only true matches, once each, whatever the block size or
    the number of repeated characters.

    Most variants have no match. Unless a block is hot, its strings are co-located by the ``home`` partition key, so
    variants that occur only once are dropped without being written or shuffled.
    """
    hot_blocks = materialize(find_hot_keys(entries, "block", CROWDED_BLOCK)).withColumn(
        "crowded", F.lit(True)
    )
    flagged = entries.join(F.broadcast(hot_blocks), "block", "left").select(
        F.xxhash64("block").alias("block"),
        "text",
        "spelling",
        F.col("crowded").isNotNull().alias("crowded"),
    )
    partition_key = F.when(F.col("crowded"), F.col("spelling")).otherwise(
        F.col("block")
    )
    indexed = _deletion_variants(
        flagged.withColumn("home", partition_key)
        .repartition(num_partitions, "home")
        .distinct()
    )
    may_match = F.col("crowded") | (
        F.count("*").over(Window.partitionBy("variant", "home")) > 1
    )
    variants = materialize(
        indexed.withColumn("kept", may_match)
        .filter("kept")
        .select("variant", "gap", "spelling")
    )
    exact_matches = (
        entries.groupBy("spelling")
        .count()
        .filter(F.col("count") > 1)
        .select("spelling", "spelling")
    )
    return (
        _meetings(variants)
        .filter(F.col("spelling_a") != F.col("spelling_b"))
        .union(exact_matches)
        .distinct()
    )


def _deletion_variants(spellings: DataFrame) -> DataFrame:
    """Generate ``variant, gap, spelling, home, crowded`` rows for each string, in time linear in its length.

    A variant's hash is built by XORing the hashes of each character and its position, so it can be derived from
    running XORs of the characters before the gap and of those after it, shifted left by one. Deleting an appended
    sentinel yields the unchanged string.
    """
    passthrough_cols = "spelling", "home", "crowded"
    char_arrays = spellings.select(
        *passthrough_cols,
        "block",
        F.length("text").alias("size"),
        F.split(F.concat("text", F.lit("$")), "").alias("letters"),
    )
    chars = char_arrays.select(
        *passthrough_cols,
        "block",
        "size",
        F.posexplode("letters").alias("place", "letter"),
    )
    text_window = Window.partitionBy("spelling", "home").orderBy("place")
    running_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    char_hash = F.xxhash64("place", "letter")
    shifted_hash = F.when(
        F.col("place") < F.col("size"), F.xxhash64(F.col("place") - 1, "letter")
    ).otherwise(0)
    prefix_hash = F.bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    suffix_hash = (
        F.bit_xor(shifted_hash)
        .over(full_window)
        .bitwiseXOR(F.bit_xor(shifted_hash).over(running_window))
    )
    gap = (F.col("place") + 1) % (F.col("size") + 1)
    return chars.select(
        F.xxhash64("block", prefix_hash.bitwiseXOR(suffix_hash)).alias("variant"),
        gap.alias("gap"),
        *passthrough_cols,
    )


def _meetings(variants: DataFrame) -> DataFrame:
    """Return ``spelling_a <= spelling_b`` for every pair of matching variants."""

    def join_variants(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
        matched = add_column_suffix(left, "a", *join_keys).join(
            add_column_suffix(right, "b", *join_keys), list(join_keys)
        )
        return matched.select(
            F.least("spelling_a", "spelling_b"), F.greatest("spelling_a", "spelling_b")
        )

    originals = variants.filter(F.col("gap") == 0)
    deletions = variants.filter(F.col("gap") > 0)
    substitutions = join_variants(deletions, deletions, "variant", "gap")
    insertions = join_variants(originals, deletions.drop("gap").distinct(), "variant")
    return substitutions.union(insertions).toDF("spelling_a", "spelling_b")

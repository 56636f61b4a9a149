"""An exact Jaccard similarity join of groups by their members."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castledger.functions.numbers import floor_div
from castledger.operators.joins import join_in_tiles, join_lookup
from castledger.operators.rows import add_column_suffix
from castledger.operators.stages import materialize

# Larger groups are split into shards of about this many members, so that no task holds an entire large group.
SHARD_SIZE = 48


def find_similar_groups(
    links: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of groups with ``min_size`` or more members and Jaccard similarity of at least ``threshold``.

    ``links`` must contain distinct ``group, member`` rows. Returns ``group_a < group_b, shared, similarity``.

    Uses prefix filtering: with members sorted by ascending frequency, two similar groups must share two members
    in their prefixes. Groups are joined on these pairs of rare members, so a very frequent member generates
    no candidates. Each candidate is then verified by counting its exact overlap.
    """
    staged_links = materialize(links)
    sizes = (
        staged_links.groupBy("group")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    frequencies = staged_links.groupBy("member").agg(F.count("*").alias("frequency"))
    enriched_links = join_lookup(
        join_lookup(staged_links, sizes, "group"), frequencies, "member"
    )
    candidates = materialize(
        _find_candidate_pairs(
            materialize(_build_shards(enriched_links, threshold)), threshold
        )
    )
    return _verify_candidates(candidates, staged_links, threshold)


def _verify_candidates(
    candidates: DataFrame, links: DataFrame, threshold: Fraction
) -> DataFrame:
    """Count each candidate pair's common members and keep the pairs that meet the similarity threshold."""
    groups = candidates.select(
        F.explode(F.array("group_a", "group_b")).alias("group")
    ).distinct()
    candidate_links = materialize(join_lookup(links, groups, "group", "left_semi"))
    members_a = join_in_tiles(
        candidates, add_column_suffix(candidate_links, "a", "member"), "group_a"
    )
    intersection = members_a.join(
        add_column_suffix(candidate_links, "b", "member"),
        ["group_b", "member"],
        "left_semi",
    )
    union_size = F.col("sizes") - F.col("shared")
    return (
        intersection.groupBy("group_a", "group_b", "sizes")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= _ceil_fraction(threshold, union_size))
        .select(
            "group_a",
            "group_b",
            "shared",
            (F.col("shared") / union_size).alias("similarity"),
        )
    )


def _ceil_fraction(share: Fraction, count: Column) -> Column:
    """Compute ``ceil(share * count)`` with integer arithmetic to avoid floating-point error."""
    return -floor_div(-count * share.numerator, share.denominator)


def _build_shards(links: DataFrame, threshold: Fraction) -> DataFrame:
    """Hash-partition each group's members into ``2 ** level`` shards, each sorted by ascending frequency.

    If two similar groups are sharded at the same level, some pair of corresponding shards is at least as similar.
    Each group is therefore sharded at the level for its own size and at the level of any smaller possible match.
    """

    def get_level(size: Column) -> Column:
        return F.greatest(F.ceil(F.log2(size / SHARD_SIZE)), F.lit(0))

    levels = F.sequence(
        get_level(_ceil_fraction(threshold, F.col("size"))), get_level(F.col("size"))
    )
    shard = F.pmod(F.xxhash64("member"), F.pow(2, "level").cast("bigint"))
    return (
        links.withColumn("level", F.explode(levels))
        .groupBy("group", "size", "level", shard.alias("shard"))
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "member")))[
                "member"
            ].alias("members")
        )
        .withColumn("length", F.size("members"))
    )


def _find_candidate_pairs(shards: DataFrame, threshold: Fraction) -> DataFrame:
    """Return group pairs with a common signature and compatible sizes, with their combined size as ``sizes``."""
    overlap_ratio = threshold / (1 + threshold)
    shorter = _build_signatures(
        shards, _ceil_fraction(2 * overlap_ratio, F.col("length"))
    )
    longer = _build_signatures(shards, _ceil_fraction(threshold, F.col("length")))
    matches = join_in_tiles(
        add_column_suffix(shorter, "a", "signature"),
        add_column_suffix(longer, "b", "signature"),
        "signature",
    )
    is_ordered = F.array("length_a", "group_a") < F.array("length_b", "group_b")
    position_filter = F.least("reach_a", "reach_b") >= _ceil_fraction(
        overlap_ratio, F.col("length_a") + F.col("length_b")
    )
    size_filter = F.least("size_a", "size_b") >= _ceil_fraction(
        threshold, F.greatest("size_a", "size_b")
    )
    return (
        matches.filter(
            (F.col("group_a") != F.col("group_b"))
            & is_ordered
            & position_filter
            & size_filter
        )
        .select(
            F.least("group_a", "group_b").alias("group_a"),
            F.greatest("group_a", "group_b").alias("group_b"),
            (F.col("size_a") + F.col("size_b")).alias("sizes"),
        )
        .distinct()
    )


def _build_signatures(shards: DataFrame, overlap: Column) -> DataFrame:
    """Hash each pair of members that could be the first two of at least ``overlap`` common members.

    ``reach`` is the maximum possible overlap starting with that pair. If one common member is sufficient,
    each member is also paired with itself.
    """
    prefix = F.slice("members", 1, (F.col("length") - overlap + 2).cast("int"))
    second_offset = F.col("first_at") + (overlap > 1).cast("int")
    second_members = F.slice("prefix", second_offset + 1, F.size("prefix"))
    return (
        shards.withColumn("prefix", prefix)
        .select("*", F.posexplode("prefix").alias("first_at", "first"))
        .select("*", F.posexplode(second_members).alias("skipped", "second"))
        .select(
            F.xxhash64("level", "first", "second").alias("signature"),
            "group",
            "size",
            "length",
            (F.col("length") - second_offset - F.col("skipped") + 1).alias("reach"),
        )
    )

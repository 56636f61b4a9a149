"""Exact search for member pairs that share several groups, without enumerating all pairs in each group.

Three filters prune the candidate pairs, and none of them produces false negatives:

- Members with too few groups are dropped.
- Two members of a group are paired only if their group bitmaps allow enough overlap.
- Each member's largest hot groups, up to one fewer than the required overlap, are excluded from the join. A
  qualifying pair must still co-occur in a group that neither excluded; the excluded groups are counted afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castledger.operators.joins import join_in_tiles, join_lookup
from castledger.operators.rows import add_column_suffix, top_n_per_group
from castledger.operators.stages import materialize, stage

# A group is hot if it has more members than this on both sides. In any other group, a link is compared
# with at most this many others on average, so the cost grows linearly with the input.
CROWD_SIZE = 200

# A member's bitmap spans these 64-bit columns. Each of the member's groups is hashed to one bit.
_BITMAP_COLUMNS = ("bits0", "bits1", "bits2", "bits3")
_PAIR_COLUMNS = ["member_a", "member_b"]


def find_frequent_pairs(
    left: DataFrame, right: DataFrame | None, min_shared: int
) -> DataFrame:
    """Return the pairs of left and right members that have at least ``min_shared`` groups in common.

    Both inputs must contain distinct ``group, member`` links. If ``right`` is None, ``left`` is self-joined
    with ``member_a < member_b``. Returns ``member_a, member_b, shared`` and each member's group count,
    ``total_a`` and ``total_b``.
    """
    sides = [
        _filter_frequent_members(links, min_shared)
        for links in (left, right)
        if links is not None
    ]
    hot_groups = stage(_find_large_groups(sides[0], sides[-1]))
    if not hot_groups.count:
        return _meetings(sides, min_shared).filter(F.col("shared") >= min_shared)

    hot_links = [
        materialize(
            join_lookup(side.select("group", "member"), hot_groups.rows, "group")
        )
        for side in sides
    ]
    remaining = [
        _exclude_largest_groups(side, hot_df, min_shared - 1)
        for side, hot_df in zip(sides, hot_links)
    ]
    # The member that excluded the smallest uncounted common group must have excluded all the others too.
    upper_bound = F.col("shared") + F.greatest(F.size("aside_a"), F.size("aside_b"))
    candidates = materialize(
        _meetings(remaining, min_shared, "aside").filter(upper_bound >= min_shared)
    )
    return _add_excluded_overlap(candidates, hot_links[0], hot_links[-1]).filter(
        F.col("shared") >= min_shared
    )


def _filter_frequent_members(links: DataFrame, min_groups: int) -> DataFrame:
    """Keep the links of members with at least ``min_groups`` groups, adding each member's ``total`` and bitmap.

    ``clashes`` counts hash collisions: the member's groups whose bit was already set by another group.
    """
    group_hash = F.xxhash64("group")
    word_index = F.pmod(F.shiftright(group_hash, 6), F.lit(len(_BITMAP_COLUMNS)))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), group_hash.bitwiseAND(63).cast("int")
    )
    words = [
        F.bit_or(F.when(word_index == i, mask).otherwise(0)).alias(name)
        for i, name in enumerate(_BITMAP_COLUMNS)
    ]
    members = (
        links.groupBy("member")
        .agg(F.count("*").alias("total"), *words)
        .filter(F.col("total") >= min_groups)
        .withColumn("clashes", F.col("total") - sum(map(F.bit_count, _BITMAP_COLUMNS)))
    )
    return materialize(join_lookup(links, members, "member"))


def _overlap_upper_bound() -> Column:
    """Return an upper bound on a pair's common groups: each sets a common bit or collides in both bitmaps."""
    common_bits = sum(
        F.bit_count(F.col(f"{name}_a").bitwiseAND(F.col(f"{name}_b")))
        for name in _BITMAP_COLUMNS
    )
    return common_bits + F.least("clashes_a", "clashes_b")


def _meetings(
    sides: list[DataFrame], min_shared: int, *passthrough_cols: str
) -> DataFrame:
    """Count the shared groups of each member pair that passes the bitmap filter."""
    pairs = join_in_tiles(
        add_column_suffix(sides[0], "a", "group"),
        add_column_suffix(sides[-1], "b", "group"),
        "group",
    )
    if len(sides) == 1:
        pairs = pairs.filter(F.col("member_a") < F.col("member_b"))
    grouping_cols = [
        f"{name}_{suffix}"
        for name in ("member", "total", *passthrough_cols)
        for suffix in "ab"
    ]
    return (
        pairs.filter(_overlap_upper_bound() >= min_shared)
        .groupBy(*grouping_cols)
        .agg(F.count("*").alias("shared"))
    )


def _find_large_groups(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the hot groups, with the member count of their smaller side as ``size``."""
    counts = [
        side.groupBy("group").count().filter(F.col("count") > CROWD_SIZE)
        for side in (left, right)
    ]
    joined = add_column_suffix(counts[0], "a", "group").join(
        add_column_suffix(counts[1], "b", "group"), "group"
    )
    return joined.select("group", F.least("count_a", "count_b").alias("size"))


def _exclude_largest_groups(
    links: DataFrame, hot_links: DataFrame, limit: int
) -> DataFrame:
    """Drop each member's ``limit`` largest hot groups and list them in ``aside`` on its remaining links."""
    largest = top_n_per_group(
        hot_links, ["member"], [F.desc("size"), F.asc("group")], limit
    )
    excluded = largest.groupBy("member").agg(
        F.sort_array(F.collect_list("group")).alias("aside")
    )
    annotated = join_lookup(links, excluded, "member", "left").withColumn(
        "aside", F.coalesce("aside", F.array())
    )
    return materialize(annotated.filter(~F.array_contains("aside", F.col("group"))))


def _add_excluded_overlap(
    candidates: DataFrame, left_hot_links: DataFrame, right_hot_links: DataFrame
) -> DataFrame:
    """Add to ``shared`` the number of hot groups that both members belong to and either one excluded."""
    common_groups = candidates.select(
        *_PAIR_COLUMNS, F.explode(F.array_union("aside_a", "aside_b")).alias("group")
    )
    for member_col, hot_links in zip(_PAIR_COLUMNS, (left_hot_links, right_hot_links)):
        memberships = hot_links.select("group", F.col("member").alias(member_col))
        common_groups = join_lookup(
            common_groups, memberships, ["group", member_col], "left_semi"
        )
    return (
        candidates.join(
            common_groups.groupBy(*_PAIR_COLUMNS).count(), _PAIR_COLUMNS, "left"
        )
        .withColumn("shared", F.col("shared") + F.coalesce("count", F.lit(0)))
        .drop("count", "aside_a", "aside_b")
    )

"""Tests that check the pair-finding operators against brute-force all-pairs comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, product
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

from castledger.operators import spellings
from castledger.operators.partners import find_frequent_pairs
from castledger.operators.similar_groups import find_similar_groups
from castledger.operators.spellings import find_fuzzy_matches
from castledger.quality import people
from tests.comparing import as_multiset

LINK_SCHEMA = "group long, member long"


def make_random_links(seed):
    """Return links for groups of varying size, most of which have a few near-duplicates."""
    rng, groups = random.Random(seed), []
    for size in [1, 2, 3, 5, 5, 6, 8, 10, 15, 25, 40, 55]:
        base_members = rng.sample(range(-5, 70), size)
        for _ in range(rng.randrange(1, 6)):
            groups.append(
                {
                    *base_members[rng.randrange(size // 2 + 1) :],
                    *rng.sample(range(70), rng.randrange(3)),
                }
            )
    return [
        (group, member) for group, members in enumerate(groups) for member in members
    ]


def group_into_sets(links, key_index):
    sets = defaultdict(set)
    for link in links:
        sets[link[key_index]].add(link[1 - key_index])
    return sorted(sets.items())


def expected_partners(pairs, min_shared):
    return as_multiset(
        [
            (a, b, len(x & y), len(x), len(y))
            for (a, x), (b, y) in pairs
            if len(x & y) >= min_shared
        ]
    )


def actual_partners(left_df, right_df, min_shared):
    pairs_df = find_frequent_pairs(left_df, right_df, min_shared)
    return as_multiset(
        pairs_df.select("member_a", "member_b", "shared", "total_a", "total_b")
    )


@pytest.mark.parametrize("min_shared", [1, 3, 6])
def test_frequent_pairs_within_one_input(spark, either_size, min_shared):
    links = make_random_links(min_shared)
    expected = expected_partners(combinations(group_into_sets(links, 1), 2), min_shared)
    assert (
        actual_partners(spark.createDataFrame(links, LINK_SCHEMA), None, min_shared)
        == expected
    )


def test_frequent_pairs_across_two_inputs(spark, either_size):
    left = make_random_links(1)
    right = make_random_links(2)
    expected = expected_partners(
        product(group_into_sets(left, 1), group_into_sets(right, 1)), 3
    )
    assert (
        actual_partners(
            spark.createDataFrame(left, LINK_SCHEMA),
            spark.createDataFrame(right, LINK_SCHEMA),
            3,
        )
        == expected
    )


def test_fingerprint_collisions_do_not_drop_pairs(spark):
    """A thousand shared groups force collisions, as they can set at most a few hundred fingerprint bits."""
    links_df = spark.range(1000).select(
        F.col("id").alias("group"), F.explode(F.lit([1, 2])).alias("member")
    )
    assert actual_partners(links_df, None, 1000) == as_multiset(
        [(1, 2, 1000, 1000, 1000)]
    )


def test_large_groups_count_as_shared_without_pairwise_expansion(spark):
    """Enumerating all pairs in either large group would produce five billion rows."""
    members_df = spark.range(100_000).toDF("member")
    links_df = members_df.select(
        F.explode(F.array(F.lit(-1), F.lit(-2), F.shiftright("member", 1))).alias(
            "group"
        ),
        "member",
    )
    counts_df = (
        find_frequent_pairs(links_df, None, 3)
        .groupBy("shared", F.col("member_b") - F.col("member_a"))
        .count()
    )
    assert counts_df.collect() == [(3, 1, 50_000)]


@pytest.mark.parametrize(
    ("threshold", "min_size"),
    [(Fraction(3, 5), 5), (Fraction(1, 4), 1), (Fraction(1), 1)],
)
def test_find_similar_groups(spark, either_size, threshold, min_size):
    links = make_random_links(3)
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(group_into_sets(links, 0), 2)
        if min(len(x), len(y)) >= min_size
        and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    assert expected
    assert as_multiset(
        find_similar_groups(
            spark.createDataFrame(links, LINK_SCHEMA), threshold, min_size
        )
    ) == as_multiset(expected)


def test_large_groups_match_and_hub_members_generate_no_candidates(spark):
    unique_members = [F.col("id") * 2 + 100_000, F.col("id") * 2 + 100_001]
    small_groups_df = spark.range(40_000).select(
        "id", F.explode(F.array(F.lit(-1), F.lit(-2), F.lit(-3), *unique_members))
    )
    large_groups_df = (
        spark.range(50_000)
        .select(F.lit(-1), "id")
        .union(spark.range(30_000).select(F.lit(-2), "id"))
    )
    links_df = small_groups_df.union(large_groups_df).toDF("group", "member")
    assert find_similar_groups(links_df, Fraction(3, 5)).collect() == [
        (-2, -1, 30_000, 0.6)
    ]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        previous, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    previous[j] + (source_char != target_char),
                    previous[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_find_fuzzy_matches(spark, either_size):
    rng = random.Random(5)
    texts = ["".join(rng.choices("aé𝓛", k=rng.randrange(5))) for _ in range(150)]
    texts += ["x" * 200 + suffix for suffix in ("", "a", "b", "ba")] * 2
    entries = [(rng.randrange(120), rng.randrange(2), text) for text in texts]
    expected = {}
    for (a, block_a, text_a), (b, block_b, text_b) in combinations(sorted(entries), 2):
        if (
            a != b
            and block_a == block_b
            and (distance := edit_distance(text_a, text_b)) <= 1
        ):
            expected[a, b] = min(distance, expected.get((a, b), 1))
    matches_df = find_fuzzy_matches(
        spark.createDataFrame(entries * 2, "id long, block long, text string")
    )
    assert as_multiset(matches_df) == as_multiset(
        [(*pair, distance) for pair, distance in expected.items()]
    )


def test_join_size_is_linear_in_text_length_for_repeated_characters(spark, monkeypatch):
    original_join = spellings._meetings
    row_counts = []

    def join_spy(variants_df):
        row_counts.append(original_join(variants_df).count())
        return original_join(variants_df)

    monkeypatch.setattr(spellings, "_meetings", join_spy)
    entries_df = spark.createDataFrame(
        [(1, 0, "a" * 30_000), (2, 0, "a" * 29_999)], "id long, block long, text string"
    )
    assert find_fuzzy_matches(entries_df).collect() == [(1, 2, 1)]
    assert row_counts == [60_000]


@pytest.mark.parametrize("crowded_block", [1, 50], ids=["all", "one"])
def test_oversized_blocks_do_not_drop_fuzzy_matches(spark, monkeypatch, crowded_block):
    monkeypatch.setattr(spellings, "CROWDED_BLOCK", crowded_block)
    rng = random.Random(7)
    texts = ["".join(rng.choices("abé", k=rng.randrange(7))) for _ in range(150)]
    entries = [
        (entry_id, max(entry_id % 8, 5), text) for entry_id, text in enumerate(texts)
    ]
    expected = [
        (a, b, distance)
        for (a, block_a, text_a), (b, block_b, text_b) in combinations(entries, 2)
        if block_a == block_b and (distance := edit_distance(text_a, text_b)) <= 1
    ]
    assert as_multiset(
        find_fuzzy_matches(
            spark.createDataFrame(entries, "id long, block long, text string")
        )
    ) == as_multiset(expected)


def test_unmatched_texts_are_not_shuffled_once_per_character(
    spark, stage_shuffles, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(8)
    entries = [
        (entry_id, entry_id % 5, "".join(rng.sample(ascii_lowercase, 20)))
        for entry_id in range(500)
    ]
    entries.append((500, 0, entries[0][2][1:]))
    matches_df = find_fuzzy_matches(
        spark.createDataFrame(entries, "id long, block long, text string")
    )
    assert matches_df.collect() == [(0, 500, 1)]
    assert sum(stage_shuffles) < 6 * len(entries)


def test_connected_components_run_only_on_matched_actors(spark, warehouse, monkeypatch):
    member_counts = []
    original_connected_members = people.connected_members

    def connected_members_spy(links_df):
        member_counts.append(links_df.select("member").distinct().count())
        return original_connected_members(links_df)

    monkeypatch.setattr(people, "connected_members", connected_members_spy)
    # The names are made up for the test.
    names = {1: "Marsh", 2: "Marsh", 3: "Marshy", 4: "Harshy", 5: "Quill", 6: "Okonedo"}
    actor_rows = [
        (str(actor), "Ada", name, "F", "1990") for actor, name in names.items()
    ]
    raw_df = spark.createDataFrame(
        actor_rows * 2, ["id", "first_name", "last_name", "gender", "year"]
    )
    roles_df = spark.createDataFrame(
        [(7, 4, "A"), (8, 2, "A"), (8, 5, "A")], "id long, actor_id long, role string"
    )
    resolved_df = people.resolve_identities(raw_df, roles_df, warehouse).select(
        "actor_id", "person_id", "films"
    )
    assert as_multiset(resolved_df) == as_multiset(
        [(1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 1, 2), (5, 5, 1), (6, 6, 0)]
    )
    assert member_counts == [4]

"""Tests that compare the graph analyses with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from castledger.network import queries
from castledger.operators import blocks, shortcuts
from castledger.operators.communities import detect_member_communities
from castledger.operators.components import connected_members
from castledger.operators.distances import compute_member_distances
from castledger.operators.stages import staged
from castledger.operators.walks import compute_pagerank
from tests.comparing import run_sql, as_multiset
from tests.running import run_queries
from tests.samples import messages, write_snapshot

SNAPSHOTS = [
    "small_snapshot",
    "chained_snapshot",
    "large chained_snapshot",
    "large hostile_snapshot",
]


@pytest.fixture(scope="module")
def chained_snapshot(tmp_path_factory):
    """Build a female-directed film with chains of varying length, a cycle, a disconnected chain and an isolated actor."""
    ids = iter(random.Random(3).sample(range(-500, 500), 1000))
    credits = []
    for start, length, end in [
        (600, 6, None),
        (601, 11, None),
        (602, 13, 603),
        (None, 40, None),
        (None, 0, None),
    ]:
        actors = [
            start or next(ids),
            *[next(ids) for _ in range(length)],
            *([end] if end else []),
        ]
        credits += [
            (1000 if start else next(ids), actor) for actor in (actors[0], end) if actor
        ]
        credits += [
            (film, actor)
            for film, *pair in zip(ids, actors, actors[1:])
            for actor in pair
        ]
    return write_snapshot(
        tmp_path_factory.mktemp("chains"),
        msg_roles=messages(
            *[f"{film};{actor};Extra\n" for film, actor in credits * 2],
            "x;1;A",
            "1;;A",
            "5;5",
        ),
        msg_directors=messages("1000;600\n"),
        raw_directors=[("0", "0", "600", None, None, "F", None)],
    )


@pytest.fixture(scope="module", params=SNAPSHOTS)
def results(request):
    return run_queries(
        request,
        ["collaboration_components", "degrees_of_separation", "actor_influence"],
    )


@pytest.fixture
def folder(results):
    return results.folder


def get_costars_by_actor(folder):
    return dict(
        run_sql(
            folder,
            "SELECT a.actor_id, list(b.actor_id) FROM credits a JOIN credits b USING (id) GROUP BY 1",
        )
    )


def search(costars, sources):
    degrees, frontier, degree = {}, set(sources), 1
    while frontier:
        degrees |= dict.fromkeys(frontier, degree)
        frontier, degree = {
            costar for actor in frontier for costar in costars[actor]
        } - degrees.keys(), degree + 1
    return degrees


def test_connected_components(results, folder):
    costars = get_costars_by_actor(folder)
    expected = {}
    for actor in sorted(costars):
        if actor not in expected:
            component = search(costars, [actor])
            expected |= {
                member: (member, actor, len(component)) for member in component
            }
    assert as_multiset(results["collaboration_components"]) == as_multiset(
        list(expected.values())
    )


def test_degrees_of_separation(results, folder):
    costars = get_costars_by_actor(folder)
    sources = run_sql(
        folder,
        "SELECT actor_id FROM credits JOIN crews USING (id) WHERE female_directors > 0",
    )
    degrees = search(costars, [actor for (actor,) in sources])
    assert as_multiset(results["degrees_of_separation"]) == as_multiset(
        [(actor, degrees.get(actor)) for actor in costars]
    )


def test_long_chain_is_fully_traversed(spark, tmp_path):
    folder = write_snapshot(
        tmp_path,
        msg_roles=messages(
            *[
                f"{film};{actor};A"
                for actor in range(1, 5001)
                for film in (actor - 1, actor)
            ]
        ),
        msg_directors=messages("0;1"),
        raw_directors=[("0", "0", "1", None, None, "F", None)],
    )
    assert as_multiset(queries.degrees_of_separation(spark, folder)) == as_multiset(
        [(actor, actor) for actor in range(1, 5001)]
    )
    assert queries.collaboration_components(spark, folder).drop(
        "actor_id"
    ).distinct().collect() == [(1, 5000)]


def test_chain_exceeding_task_limit_takes_far_fewer_iterations_than_hops(
    spark, monkeypatch
):
    monkeypatch.setattr("castledger.operators.distances.MAX_LINKS_PER_TASK", 12)
    monkeypatch.setattr(shortcuts, "stage", Mock(wraps=shortcuts.stage))
    chain = [(film, actor) for actor in range(1, 1001) for film in (actor - 1, actor)]
    # Add a clique in the middle of the chain that shortcutting cannot eliminate.
    clique = [
        (film, actor) for film in range(-5, 0) for actor in (500, *range(2000, 2005))
    ]
    links_df = spark.createDataFrame(chain + clique, "group long, member long")
    distances = dict(
        compute_member_distances(links_df, spark.range(1).toDF("group")).collect()
    )
    assert distances == {actor: actor for actor in range(1, 1001)} | dict.fromkeys(
        range(2000, 2005), 501
    )
    assert shortcuts.stage.call_count < 60


def test_unordered_chains_and_star_contract_over_multiple_iterations(
    spark, as_if_large
):
    links = [
        (member // 400 * 1000 + member + step, member)
        for member in range(800)
        for step in (0, 1)
    ]
    links += [(-1, member) for member in range(800, 1200)]
    random.Random(4).shuffle(links)
    components = defaultdict(set)
    for member, component in connected_members(
        spark.createDataFrame(links, "group long, member long")
    ).collect():
        components[component].add(member)
    assert sorted(components.values(), key=min) == [
        set(range(start, start + 400)) for start in (0, 400, 800)
    ]


def test_influence_matches_exact_solution_within_tolerance(results, folder):
    films, actors = np.array(run_sql(folder, "FROM credits")).T
    actor_ids, actor_indices = np.unique(actors, return_inverse=True)
    film_ids, film_indices = np.unique(films, return_inverse=True)
    incidence = np.zeros((len(actor_ids), len(film_ids)))
    incidence[actor_indices, film_indices] = 1
    transitions = (incidence / incidence.sum(axis=1, keepdims=True)) @ (
        incidence / incidence.sum(axis=0)
    ).T
    exact = np.linalg.solve(
        np.eye(len(actor_ids)) - 0.85 * transitions.T, np.full(len(actor_ids), 0.15)
    )
    female_ids = {actor for actor, _ in run_sql(folder, "FROM female_actors")}

    actual = sorted(results["actor_influence"])
    assert [(row.actor_id, row.female) for row in actual] == [
        (actor, actor in female_ids) for actor in actor_ids
    ]
    assert [row.influence for row in actual] == pytest.approx(exact, rel=0.001)


def test_detects_planted_communities_despite_hub_member(spark, either_size):
    rng = random.Random(2)
    links = [
        (group, group % 4 * 100 + member)
        for group in range(120)
        for member in rng.sample(range(20), 8)
    ]
    links += [(group, -1) for group in range(120)] + [(999, 999)]
    communities = defaultdict(set)
    for member, community in detect_member_communities(
        spark.createDataFrame(links, "group long, member long")
    ).collect():
        if member != -1:
            communities[community].add(member)
    assert sorted(communities.values(), key=min) == [
        *[set(range(start, start + 20)) for start in range(0, 400, 100)],
        {999},
    ]


def make_links_with_hubs():
    """Return links for six overlapping communities, a hub member in every group and a hub group with half the members."""
    rng = random.Random(6)
    links = {
        (group, group % 6 * 30 + member)
        for group in range(150)
        for member in rng.sample(range(35), 5)
    }
    return sorted(
        links
        | {(group, -(2**40)) for group in range(-1, 150)}
        | {(-1, 2 * i) for i in range(90)}
    )


def test_communities_match_reference_label_propagation(spark, either_size):
    links = make_links_with_hubs()
    links_df = spark.createDataFrame(links, "group long, member long")
    tie_breakers = dict(
        links_df.select(
            "member", F.pmod(F.xxhash64("member"), F.lit(2**40)) / 2**40
        ).collect()
    )

    def propagate_labels(labels, edges):
        volumes = Counter(labels[neighbor] for _, neighbor in edges)
        votes_by_node = defaultdict(Counter)
        new_labels = {}
        for node, neighbor in edges:
            votes_by_node[node][labels[neighbor]] += 1
        for node, votes in votes_by_node.items():
            expected_votes = {
                label: votes.total() * (volumes[label] * 20 // len(edges))
                for label in votes
            }
            new_labels[node] = max(
                (votes[label] * 20 - expected_votes[label] + tie_breakers[label], label)
                for label in votes
            )[1]
        return new_labels

    member_labels, internal_link_count, gain = (
        {member: member for member in tie_breakers},
        0,
        len(links),
    )
    while gain >= 0.01 * len(links):
        group_labels = propagate_labels(member_labels, links)
        member_labels = propagate_labels(group_labels, [link[::-1] for link in links])
        gain = (
            sum(group_labels[group] == member_labels[member] for group, member in links)
            - internal_link_count
        )
        internal_link_count += gain
    assert as_multiset(detect_member_communities(links_df)) == as_multiset(
        list(member_labels.items())
    )


def test_label_propagation_shuffles_fewer_total_rows_than_link_count(
    spark, stage_shuffles
):
    links = make_links_with_hubs()
    detect_member_communities(spark.createDataFrame(links, "group long, member long"))
    assert 0 < sum(stage_shuffles) < len(links)


def test_pagerank_with_hubs_matches_exact_solution_within_tolerance(spark, as_if_large):
    links = make_links_with_hubs()
    (_, group_indices), (member_ids, member_indices) = (
        np.unique(column, return_inverse=True) for column in np.array(links).T
    )
    incidence = np.zeros((len(member_ids), group_indices.max() + 1))
    incidence[member_indices, group_indices] = 1
    transitions = (incidence / incidence.sum(axis=1, keepdims=True)) @ (
        incidence / incidence.sum(axis=0)
    ).T
    exact = np.linalg.solve(
        np.eye(len(member_ids)) - 0.85 * transitions.T, np.full(len(member_ids), 0.15)
    )
    actual = sorted(
        compute_pagerank(
            spark.createDataFrame(links, "group long, member long"), 0.85, 0.001
        ).collect()
    )
    assert [row.member for row in actual] == list(member_ids)
    assert [row.share for row in actual] == pytest.approx(exact, rel=0.001)


def test_pagerank_shuffles_fewer_total_rows_than_link_count(spark, stage_shuffles):
    links = make_links_with_hubs()
    compute_pagerank(
        spark.createDataFrame(links, "group long, member long"), 0.85, 0.05
    )
    assert 0 < sum(stage_shuffles) < len(links)


def test_hub_links_are_split_across_blocks(spark, as_if_large):
    stars_df = spark.range(1, 901).selectExpr(
        "inline(array((0L AS group, id AS member), (id AS group, 0L AS member)))"
    )
    with staged(stars_df) as links_df, blocks.link_blocks(links_df) as sides:
        for side in sides:
            block_sizes = [
                np.frombuffer(row.sizes, np.int32).sum() for row in side.rows.collect()
            ]
            assert side.hub_degrees == [900]
            assert sum(block_sizes) == 1800 and max(block_sizes) < 400


def test_empty_blocks_are_skipped(spark, monkeypatch):
    monkeypatch.setattr(blocks, "LINKS_PER_BLOCK", 1)
    monkeypatch.setattr(blocks, "HUB_SHARE", 10)
    links_df = spark.createDataFrame(
        [(1, 1), (1, 2), (1, 3), (2, 4)], "group long, member long"
    )
    labels = dict(detect_member_communities(links_df).collect())
    assert labels[1] == labels[2] == labels[3] != labels[4]


def test_lower_tolerance_converges_to_fewer_communities(spark):
    rng = random.Random(2)
    links = [
        (group, group % 4 * 1000 + member)
        for group in range(400)
        for member in rng.sample(range(60), 6)
    ]
    links_df = spark.createDataFrame(links, "group long, member long")
    early_stop_count, converged_count = (
        detect_member_communities(links_df, gain).select("community").distinct().count()
        for gain in (0.99, 0.01)
    )
    assert early_stop_count > 2 * converged_count


def test_communities_have_high_modularity_and_consistent_statistics(
    spark, medium_snapshot
):
    rows = queries.collaboration_communities(spark, medium_snapshot).collect()
    community_by_actor = {row.actor_id: row.community for row in rows}
    casts = [
        cast
        for (cast,) in run_sql(
            medium_snapshot, "SELECT list(actor_id) FROM credits GROUP BY id"
        )
    ]
    assert len(rows) == len(community_by_actor) and community_by_actor.keys() == {
        actor for cast in casts for actor in cast
    }

    volumes = Counter(community_by_actor[actor] for cast in casts for actor in cast)
    total_credits, modularity = volumes.total(), 0.0
    for cast in casts:
        cast_counts = Counter(map(community_by_actor.get, cast))
        modularity += (
            max(
                count - len(cast) * volumes[community] / total_credits
                for community, count in cast_counts.items()
            )
            / total_credits
        )
    assert modularity > 0.55

    sizes = Counter(community_by_actor.values())
    female_actors = dict(run_sql(medium_snapshot, "FROM female_actors"))
    female_counts = Counter(map(community_by_actor.get, female_actors))
    for actor, is_female, community, *stats in rows:
        assert is_female == (actor in female_actors)
        assert stats == [
            sizes[community],
            female_counts[community],
            female_counts[community] / sizes[community],
        ]

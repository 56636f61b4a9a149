"""Tests that compare the blockwise ordering operators with plain Python implementations."""

import random
from itertools import groupby

import pytest

from castledger.operators import ordering
from tests.comparing import as_multiset


@pytest.fixture(params=[0.02, 0.5], ids=["long runs", "short runs"])
def series(request):
    """Return ``(key, position, value)`` rows sorted by position. Key 0 has half the rows, and positions have huge gaps."""
    rng = random.Random(7)
    rows = []
    position = -50
    value_by_key = {}
    for _ in range(600):
        key = rng.choice([0, rng.randrange(40)])
        position += rng.choices([1, 2**55], [200, 1])[0]
        if key not in value_by_key or rng.random() < request.param:
            value_by_key[key] = rng.randrange(3)
        rows.append((key, position, value_by_key[key]))
    return rows


@pytest.fixture
def frame(spark, series):
    return spark.createDataFrame(series[::-1], "key long, position long, value long")


def group_by_key(series):
    return [list(rows) for _, rows in groupby(sorted(series), key=lambda row: row[0])]


def test_runs_are_merged_across_blocks(series, frame):
    expected = []
    for rows in group_by_key(series):
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[2])]
        next_starts = [run[0][1] for run in runs[1:]] + [None]
        for run_number, (run, next_start) in enumerate(zip(runs, next_starts), start=1):
            key, start, value = run[0]
            expected.append((key, run_number, value, start, next_start, len(run)))
    blocked_df = ordering.with_range_blocks(frame, "position")
    assert as_multiset(
        ordering.collapse_runs(blocked_df, "key", "position", "value")
    ) == as_multiset(expected)


def test_blocks_are_balanced_despite_gaps(frame):
    assert (
        max(
            row["count"]
            for row in ordering.with_range_blocks(frame, "position")
            .groupBy("_block")
            .count()
            .collect()
        )
        < 75
    )


def test_preceding_max_propagates_across_blocks(series, frame):
    expected = [
        (*row, max((preceding[2] for preceding in rows[:index]), default=None))
        for rows in group_by_key(series)
        for index, row in enumerate(rows)
    ]
    assert as_multiset(
        ordering.with_preceding_max(frame, "key", "position", "value")
    ) == as_multiset(expected)


def test_rows_are_numbered_globally_and_by_key(series, frame, either_size):
    numbered = [(*row, row_number) for row_number, row in enumerate(series, start=1)]
    ranked = [
        (*row, rank)
        for rows in group_by_key(series)
        for rank, row in enumerate(rows, start=1)
    ]
    assert as_multiset(
        ordering.add_global_row_number(frame, "position")
    ) == as_multiset(numbered)
    assert as_multiset(
        ordering.rank_within_key(frame, "key", "position")
    ) == as_multiset(ranked)


def test_explode_range_emits_each_number_once(spark, either_size):
    limits = [1, 4, 5, 11]
    exploded_df = ordering.explode_range(
        spark.createDataFrame([(limit,) for limit in limits], "top long"), "top", "n"
    )
    assert as_multiset(exploded_df) == as_multiset(
        [(limit, n) for limit in limits for n in range(1, limit + 1)]
    )

"""Tests for materializing a snapshot's entities for reuse across queries."""

from castledger.catalogue import prepare_snapshot
from castledger.queries import QUERIES
from castledger.sql import get_query_sql
from tests.comparing import assert_matches_sql
from tests.samples import generate_adversarial_rows, write_snapshot


def test_prepared_snapshot_is_queryable_without_raw_inputs(
    spark, hostile_snapshot, tmp_path
):
    snapshot_dir = write_snapshot(tmp_path, **generate_adversarial_rows())
    prepare_snapshot(spark, snapshot_dir)
    write_snapshot(tmp_path)
    prepare_snapshot(spark, snapshot_dir)
    for name in (
        "film_facts",
        "genre_trends",
        "top_female_actors_per_year",
        "top_female_directors",
    ):
        assert (
            assert_matches_sql(
                QUERIES[name](spark, snapshot_dir),
                hostile_snapshot,
                get_query_sql(QUERIES[name]),
            )
            > 0
        )

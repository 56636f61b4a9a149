"""Data quality audits that run on the raw inputs in a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castledger.catalogue import Catalogue
from castledger.operators.rows import with_literal_columns, union_by_name
from castledger.operators.stages import frees_stages
from castledger.plans.parsing import parse_accepted_messages
from castledger.quality.links import audit_foreign_keys
from castledger.quality.loads import (
    audit_load,
    audit_numeric_fields,
    reconcile_female_count,
)
from castledger.quality.messages import (
    infer_genre_names,
    find_late_arrivals,
    repair_film_messages,
    count_resends,
)
from castledger.quality.people import (
    find_conflicting_ids,
    find_likely_duplicates,
    resolve_identities,
)
from castledger.schemas import MOVIES_TOPIC, ROLES_TOPIC
from castledger.sources.locations import scratch_folder
from castledger.sources.snapshot import RAW_ACTORS, RAW_DIRECTORS, Snapshot
from castledger.sources.warehouse import FolderWarehouse


def batch_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Account for every row of the three exports as loaded or rejected, with the rejection reason."""
    return audit_load(
        Snapshot(spark, folder).exports, scratch_folder(spark, "quarantine").path
    )


def number_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each id and year field that lenient parsing nulls or truncates."""
    snapshot = Snapshot(spark, folder)
    return audit_numeric_fields(snapshot.exports, snapshot.all_messages)


def female_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile female_count with the stored people tables, reporting differences and omitted years."""
    snapshot = Snapshot(spark, folder)
    return reconcile_female_count(snapshot.raw_directors, snapshot.raw_actors)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Check foreign keys, distinguishing parent rows that were filtered out from those missing in the source."""
    snapshot = Snapshot(spark, folder)
    return audit_foreign_keys(snapshot.exports, snapshot.all_messages)


def conflicting_people(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ids that are listed with more than one name or gender."""
    snapshot = Snapshot(spark, folder)
    sources = {RAW_DIRECTORS: snapshot.raw_directors, RAW_ACTORS: snapshot.raw_actors}
    return union_by_name(
        with_literal_columns(find_conflicting_ids(df), source=name)
        for name, df in sources.items()
    )


@frees_stages
def duplicate_actor_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of actor ids that are likely duplicates."""
    return find_likely_duplicates(Snapshot(spark, folder).raw_actors)


def resolve_actor_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Build a master list of actors by merging likely duplicates under a canonical id and name."""
    snapshot = Snapshot(spark, folder)
    roles = parse_accepted_messages(snapshot.messages(ROLES_TOPIC), ROLES_TOPIC).select(
        *ROLES_TOPIC.fields
    )
    return resolve_identities(
        snapshot.raw_actors, roles, FolderWarehouse.scratch(spark)
    )


def repair_shifted_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Recover the film messages whose title contains a semicolon."""
    return repair_film_messages(Snapshot(spark, folder).messages(MOVIES_TOPIC))


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """List the messages that arrive out of order by more than one micro-batch interval."""
    return find_late_arrivals(Snapshot(spark, folder).all_messages)


def resent_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Count retried or replayed messages per topic. The standard loads do not deduplicate them."""
    messages_by_topic = Snapshot(spark, folder).all_messages
    return union_by_name(
        with_literal_columns(count_resends(df), topic=topic.name)
        for topic, df in messages_by_topic.items()
    )


def genre_id_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the genre name for each genre id in the film messages."""
    catalogue = Catalogue(spark, folder)
    return infer_genre_names(catalogue.films, catalogue.genres)

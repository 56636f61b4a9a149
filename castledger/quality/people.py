"""Detect ids shared by multiple people, and people duplicated under multiple ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from castledger.functions.text import empty_as_null, strip_space
from castledger.operators.components import connected_members
from castledger.operators.joins import join_lookup
from castledger.operators.rows import drop_missing, with_scan_position
from castledger.operators.spellings import find_fuzzy_matches
from castledger.operators.stages import frees_stages, materialize
from castledger.plans.cleaning import integer_field, parse_people
from castledger.schemas import BIGINT, FEMALE, ROLES, STRING, TableSpec, schema_of
from castledger.sources.warehouse import Warehouse

ACTOR_PERSONS = TableSpec("actor_persons", schema_of(actor_id=BIGINT, person_id=BIGINT))
PERSONS = TableSpec(
    "persons",
    schema_of(person_id=BIGINT, female=BooleanType(), name=STRING, films=BIGINT),
)
PERSON_ROLES = TableSpec("person_roles", ROLES.schema)


def find_conflicting_ids(raw_people: DataFrame) -> DataFrame:
    """Return the ids that have more than one name or more than one gender in a people export."""
    return (
        drop_missing(parse_people(raw_people), "id")
        .groupBy("id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("name").alias("name_count"),
            F.count_distinct("gender").alias("gender_count"),
        )
        .filter((F.col("name_count") > 1) | (F.col("gender_count") > 1))
    )


def find_likely_duplicates(raw_people: DataFrame) -> DataFrame:
    """Return pairs of ids with the same year and first name, and last names within edit distance 1.

    Name matching ignores case and leading or trailing whitespace, but is accent-sensitive.
    """
    return find_fuzzy_matches(_build_match_entries(raw_people))


@frees_stages
def resolve_identities(
    raw_actors: DataFrame, roles: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Merge ids transitively linked by ``find_likely_duplicates`` into persons, each keyed by its minimum id.

    Overwrites three tables. ``actor_persons`` maps actor ids to person ids. ``person_roles`` is ``roles`` with the
    actor ids remapped. ``persons`` holds each person's female flag (true if any of their rows is female), most
    frequent name (ties go to the first in sort order) and film count. Returns each actor id with its person record.
    """
    mapping_table, persons_table, person_roles_table = warehouse.ensure_all(
        [ACTOR_PERSONS, PERSONS, PERSON_ROLES]
    )
    is_female = F.col("gender").eqNullSafe(FEMALE)
    name_counts = materialize(
        drop_missing(parse_people(raw_actors), "id")
        .groupBy(F.col("id").alias("actor_id"), "name")
        .agg(F.count("*").alias("uses"), F.bool_or(is_female).alias("female"))
    )
    remapped_ids = materialize(_resolve_canonical_ids(raw_actors))
    canonical_id = F.coalesce("person_id", "actor_id")
    id_mapping = (
        name_counts.select("actor_id").distinct().join(remapped_ids, "actor_id", "left")
    )
    mapping_table.replace(id_mapping.withColumn("person_id", canonical_id))

    mapped_roles = join_lookup(
        with_scan_position(roles), remapped_ids, "actor_id", "left"
    )
    person_roles_table.replace(mapped_roles.withColumn("actor_id", canonical_id))

    film_counts = (
        person_roles_table.read()
        .groupBy(F.col("actor_id").alias("person_id"))
        .agg(F.count_distinct("id").alias("films"))
    )
    most_frequent_name = F.min(
        F.when(F.col("name").isNotNull(), F.struct(-F.col("uses"), "name"))
    )["name"]
    person_attributes = (
        join_lookup(name_counts, remapped_ids, "actor_id", "left")
        .groupBy(canonical_id.alias("person_id"), "name")
        .agg(F.sum("uses").alias("uses"), F.bool_or("female").alias("female"))
        .groupBy("person_id")
        .agg(F.bool_or("female").alias("female"), most_frequent_name.alias("name"))
    )
    persons_table.replace(
        person_attributes.join(film_counts, "person_id", "left").fillna({"films": 0})
    )
    return join_lookup(mapping_table.read(), persons_table.read(), "person_id").select(
        "actor_id", *PERSONS.columns
    )


def _resolve_canonical_ids(raw_people: DataFrame) -> DataFrame:
    """Return ``actor_id, person_id`` for ids linked to a smaller id. Unmatched ids are excluded from the graph.

    Ids with an identical spelling are linked to their minimum id, which avoids generating all pairs.
    """
    entries = materialize(_build_match_entries(raw_people))
    has_multiple_ids = (F.min("id") < F.max("id")).alias("shared")
    spellings = materialize(
        entries.groupBy("block", "text").agg(F.min("id").alias("id"), has_multiple_ids)
    )
    representative_ids = spellings.filter("shared").select(
        "block", "text", F.col("id").alias("id_a")
    )
    exact_matches = join_lookup(
        with_scan_position(entries), representative_ids, ["block", "text"]
    ).select("id_a", "id")
    pairs = (
        find_fuzzy_matches(spellings.drop("shared"))
        .select("id_a", "id_b")
        .union(exact_matches)
    )
    edges = materialize(
        pairs.select("id_a", F.explode(F.array("id_a", "id_b")))
        .toDF("group", "member")
        .distinct()
    )
    members = connected_members(edges).toDF("actor_id", "component")
    canonical_ids = members.groupBy("component").agg(
        F.min("actor_id").alias("person_id")
    )
    return (
        join_lookup(members, canonical_ids, "component")
        .drop("component")
        .filter(F.col("actor_id") != F.col("person_id"))
    )


def _build_match_entries(raw_people: DataFrame) -> DataFrame:
    """Return each complete row's ``id``, blocking key (year and first name) as ``block``, and last name as ``text``."""

    def normalize_name(col_name: str) -> Column:
        return empty_as_null(F.lower(strip_space(F.col(col_name)))).alias(col_name)

    normalized = raw_people.select(
        integer_field("id"),
        integer_field("year"),
        normalize_name("first_name"),
        normalize_name("last_name"),
    )
    complete_rows = drop_missing(normalized, *normalized.columns)
    blocking_key = F.struct("year", "first_name").alias("block")
    return complete_rows.select("id", blocking_key, F.col("last_name").alias("text"))

-- DuckDB's levenshtein counts bytes, so one edit is spelled out by characters.
WITH RECURSIVE listed AS (
    SELECT DISTINCT lenient_int(id) AS id, lenient_int(year) AS year,
           lower(stripped(first_name)) AS given, lower(stripped(last_name)) AS family
    FROM raw_actors WHERE NOT is_blank(first_name) AND NOT is_blank(last_name)
),
matches AS MATERIALIZED (
    SELECT DISTINCT a.id, b.id AS other
    FROM listed a JOIN listed b USING (year, given)
    WHERE a.id <> b.id
      AND list_bool_or([left(a.family, i) = left(b.family, i)
                        AND (substr(a.family, i + 2) IN (substr(b.family, i + 1), substr(b.family, i + 2))
                             OR substr(a.family, i + 1) = substr(b.family, i + 2))
                        FOR i IN range(length(a.family) + 1)])
),
actor_rows AS (SELECT id AS actor_id, name, gender FROM people WHERE source = 'raw_actors' AND id IS NOT NULL),
reached AS (
    SELECT actor_id, actor_id AS id FROM actor_rows UNION SELECT actor_id, other FROM reached JOIN matches USING (id)
),
mapping AS (SELECT actor_id, min(id) AS person_id FROM reached GROUP BY ALL),
genders AS (
    SELECT person_id, bool_or(gender IS NOT DISTINCT FROM 'F') AS female
    FROM mapping JOIN actor_rows USING (actor_id) GROUP BY ALL
),
names AS (
    SELECT person_id, name FROM mapping JOIN actor_rows USING (actor_id) WHERE name IS NOT NULL GROUP BY person_id, name
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, name) = 1
),
works AS (SELECT person_id, count(DISTINCT id) AS films FROM mapping LEFT JOIN credits USING (actor_id) GROUP BY ALL)
SELECT actor_id, person_id, female, name, films
FROM mapping JOIN genders USING (person_id) JOIN works USING (person_id) LEFT JOIN names USING (person_id)

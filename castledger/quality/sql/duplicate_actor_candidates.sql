-- DuckDB's levenshtein counts bytes, so one edit is spelled out by characters.
WITH listed AS (
    SELECT DISTINCT lenient_int(id) AS id, lenient_int(year) AS year,
           lower(stripped(first_name)) AS given, lower(stripped(last_name)) AS family
    FROM raw_actors WHERE NOT is_blank(first_name) AND NOT is_blank(last_name)
)
SELECT a.id AS id_a, b.id AS id_b, min((a.family <> b.family)::BIGINT) AS distance
FROM listed a JOIN listed b USING (year, given)
WHERE a.id < b.id
  AND list_bool_or([left(a.family, i) = left(b.family, i)
                    AND (substr(a.family, i + 2) IN (substr(b.family, i + 1), substr(b.family, i + 2))
                         OR substr(a.family, i + 1) = substr(b.family, i + 2))
                    FOR i IN range(length(a.family) + 1)])
GROUP BY ALL

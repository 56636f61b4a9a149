-- Every stretch of up to three non-blank lines is compared by its text. Ids are taken to be unique.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts)))::INT AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
filled AS (
    SELECT doc_id, number, stripped(line) AS content FROM lines WHERE NOT is_blank(line)
),
stretches AS (
    SELECT doc_id, number AS first, numbers[size] AS last, size, contents[:size] AS run
    FROM (SELECT doc_id, number, list(number) OVER next AS numbers, list(content) OVER next AS contents
          FROM filled WINDOW next AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
         unnest(range(1, len(numbers) + 1)) AS sizes (size)
),
later_runs AS (
    SELECT doc_id, first, last FROM stretches
    WHERE size = 3 OR len(regexp_extract_all(array_to_string(run, ' '), '[^ ]+')) >= 50
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first) > 1
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS number, true AS gone FROM later_runs
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') END AS text,
       count(gone) AS n_removed,
       coalesce(list(lines.number ORDER BY number) FILTER (gone), []) AS removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number)
GROUP BY doc_id

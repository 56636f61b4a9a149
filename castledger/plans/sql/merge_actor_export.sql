WITH changes AS (
    FROM people WHERE source = 'later_actors' AND id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
)
SELECT *, 'kept' AS origin FROM actors ANTI JOIN changes USING (id)
UNION ALL
SELECT id, name, year, gender, CASE WHEN id IN (SELECT id FROM actors) THEN 'updated' ELSE 'inserted' END
FROM changes WHERE gender = 'F' AND name IS NOT NULL

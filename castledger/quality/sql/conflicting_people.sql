SELECT source, id, count(*) AS row_count, count(DISTINCT name) AS name_count, count(DISTINCT gender) AS gender_count
FROM people WHERE source LIKE 'raw%' AND id IS NOT NULL
GROUP BY ALL HAVING name_count > 1 OR gender_count > 1

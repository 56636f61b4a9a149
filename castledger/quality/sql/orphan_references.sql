WITH pointers (link, target, id) AS (
    SELECT 'roles.id', 'movies', id FROM roles
    UNION ALL SELECT 'movies_directors.id', 'movies', id FROM movies_directors
    UNION ALL SELECT 'movies_genres.id', 'movies', id FROM movies_genres
    UNION ALL SELECT 'roles.actor_id', 'raw_actors', actor_id FROM roles
    UNION ALL SELECT 'movies_directors.director_id', 'raw_directors', director_id FROM movies_directors
),
kept (target, id) AS (
    SELECT 'movies', id FROM movies
    UNION SELECT 'raw_actors', id FROM actors
    UNION SELECT 'raw_directors', id FROM directors
),
arrived (target, id) AS (SELECT 'movies', id FROM movie_messages UNION SELECT source, id FROM people)
SELECT link,
       CASE WHEN pointers.id IS NULL THEN 'null_id'
            WHEN kept.id IS NOT NULL THEN 'matched'
            WHEN arrived.id IS NOT NULL THEN 'filtered'
            ELSE 'unknown' END AS status,
       count(*) AS row_count, count(DISTINCT pointers.id) AS distinct_ids
FROM pointers LEFT JOIN kept USING (target, id) LEFT JOIN arrived USING (target, id)
GROUP BY ALL

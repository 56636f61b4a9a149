WITH listed AS (SELECT id, genre_id, genre FROM films JOIN genres USING (id))
SELECT genre_id, genre, films, agreeing_films, agreeing_films / films AS agreement
FROM (SELECT genre_id, genre, count(*) AS agreeing_films FROM listed GROUP BY ALL)
JOIN (SELECT genre_id, count(DISTINCT id) AS films FROM listed GROUP BY ALL) USING (genre_id)
QUALIFY row_number() OVER (PARTITION BY genre_id ORDER BY agreeing_films DESC, genre) = 1

WITH fields (source, field, position) AS (
    VALUES ('raw_directors', 'id', 1), ('raw_directors', 'year', 2),
           ('raw_actors', 'id', 1), ('raw_actors', 'year', 2),
           ('raw_movies_genres', 'id', 1), ('raw_movies_genres', 'year', 2),
           ('msg_movies', 'id', 1), ('msg_movies', 'year', 3), ('msg_movies', 'genre_id', 5),
           ('msg_roles', 'id', 1), ('msg_roles', 'actor_id', 2),
           ('msg_directors', 'id', 1), ('msg_directors', 'director_id', 2)
),
inputs AS (
    SELECT source, [id, year] AS f FROM people_text
    UNION ALL SELECT 'raw_movies_genres', [id, year] FROM raw_movies_genres
    UNION ALL SELECT 'msg_' || topic, f FROM messages
),
readings AS (
    SELECT source, field, f[position] AS text,
           CASE WHEN f IS NULL THEN NULL
                WHEN text IS NULL OR is_blank(text) THEN 'missing'
                WHEN lenient_int(text) IS NULL THEN 'rejected'
                WHEN regexp_matches(text, '\.\d*[1-9]') THEN 'truncated'
                ELSE 'intact' END AS reading
    FROM fields LEFT JOIN inputs USING (source)
)
SELECT source, field,
       count(*) FILTER (reading = 'missing') AS missing, count(*) FILTER (reading = 'rejected') AS rejected,
       count(*) FILTER (reading = 'truncated') AS truncated, count(*) FILTER (reading = 'intact') AS intact
FROM readings GROUP BY ALL

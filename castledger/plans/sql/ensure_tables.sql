SELECT table_name, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name,
       unnest([CASE WHEN name = 'score' THEN 'double'
                    WHEN name IN ('title', 'role', 'name', 'gender', 'genre') THEN 'string'
                    ELSE 'bigint' END FOR name IN names]) AS data_type,
       CASE table_name WHEN 'movies_genres' THEN (SELECT count(*) FROM movies_genres) ELSE 0 END AS row_count
FROM (VALUES ('movies', ['index', 'id', 'title', 'year', 'score', 'genre_id']),
             ('roles', ['id', 'actor_id', 'role']),
             ('directors', ['id', 'name', 'year', 'gender']),
             ('actors', ['id', 'name', 'year', 'gender']),
             ('movies_genres', ['id', 'genre', 'year']),
             ('female_count', ['year', 'Count_Female_directors', 'Count_Female_actors']),
             ('movies_directors', ['id', 'director_id'])) AS tables (table_name, names)

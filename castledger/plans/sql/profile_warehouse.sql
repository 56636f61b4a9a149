WITH cells AS (
    FROM (SELECT 'directors' AS table_name, COLUMNS(*)::VARCHAR FROM directors
          UNION ALL BY NAME SELECT 'actors' AS table_name, COLUMNS(*)::VARCHAR FROM actors
          UNION ALL BY NAME SELECT 'movies_genres' AS table_name, COLUMNS(*)::VARCHAR FROM movies_genres
          UNION ALL BY NAME SELECT 'female_count' AS table_name, COLUMNS(*)::VARCHAR FROM female_count
          UNION ALL BY NAME SELECT 'movies' AS table_name, COLUMNS(*)::VARCHAR
                            FROM (SELECT * REPLACE (if(score = 0, 0, score) AS score) FROM movies)
          UNION ALL BY NAME SELECT 'roles' AS table_name, COLUMNS(*)::VARCHAR FROM roles
          UNION ALL BY NAME SELECT 'movies_directors' AS table_name, COLUMNS(*)::VARCHAR FROM movies_directors)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
),
declared AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES ('directors', ['id', 'name', 'year', 'gender']), ('actors', ['id', 'name', 'year', 'gender']),
                 ('movies_genres', ['id', 'genre', 'year']),
                 ('female_count', ['year', 'Count_Female_directors', 'Count_Female_actors']),
                 ('movies', ['index', 'id', 'title', 'year', 'score', 'genre_id']),
                 ('roles', ['id', 'actor_id', 'role']), ('movies_directors', ['id', 'director_id'])
    ) AS tables (table_name, names)
),
counted AS (
    SELECT table_name, column_name, cell, count(*) AS copies,
           CASE WHEN column_name IN ('name', 'gender', 'genre', 'title', 'role') THEN length(cell)
                ELSE TRY_CAST(cell AS DOUBLE) END AS measure
    FROM cells GROUP BY table_name, column_name, cell
)
SELECT table_name, column_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(copies) FILTER (is_blank(cell)), 0)::BIGINT AS blank_count,
       count(cell) AS distinct_count, coalesce(max(copies) FILTER (cell IS NOT NULL), 0) AS top_count,
       min(measure) AS min_value, max(measure) AS max_value
FROM declared LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL

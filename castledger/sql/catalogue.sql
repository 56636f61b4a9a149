WITH
-- Every input row, typed.
people_text AS (
    SELECT 'raw_actors' AS source, NULL AS line_no, id, first_name, last_name, gender, year FROM raw_actors
    UNION ALL
    SELECT 'raw_directors', NULL, id, first_name, last_name, gender, year FROM raw_directors
),
export_fields AS (
    SELECT line_no, file_name,
           [nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
            FOR field IN regexp_extract_all(
                CASE file_name WHEN 'actors' THEN ',' ELSE '' END || line || ',', '("[^"]*"|[^,]*),', 1)] AS f
    FROM export_lines
    WHERE file_name IN ('actors', 'directors') AND NOT is_blank(line)
),
people AS (
    SELECT source, line_no, lenient_int(id) AS id, nullif(first_name, '') || ' ' || nullif(last_name, '') AS name,
           lenient_int(year) AS year, nullif(gender, '') AS gender
    FROM (FROM people_text
          UNION ALL
          SELECT 'later_' || file_name, line_no, f[3], f[4], f[5], f[6], f[7] FROM export_fields)
),
genre_rows AS (
    SELECT lenient_int(id) AS id, nullif(genre, '') AS genre, lenient_int(year) AS year FROM raw_movies_genres
),
messages AS (
    SELECT topic, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time,
           decode(value) AS message, string_split(decode(value), ';') AS f
    FROM (SELECT 'movies' AS topic, * FROM msg_movies
          UNION ALL SELECT 'roles', * FROM msg_roles
          UNION ALL SELECT 'directors', * FROM msg_directors)
),
movie_messages AS (
    SELECT *, lenient_int(f[1]) AS id, f[2] AS title, lenient_int(f[3]) AS year,
           lenient_score(f[4]) AS score, lenient_int(f[5]) AS genre_id
    FROM messages WHERE topic = 'movies'
),
role_messages AS (
    SELECT *, lenient_int(f[1]) AS id, lenient_int(f[2]) AS actor_id, f[3] AS role
    FROM messages WHERE topic = 'roles'
),
director_messages AS (
    SELECT *, lenient_int(f[1]) AS id, lenient_int(f[2]) AS director_id FROM messages WHERE topic = 'directors'
),
required_fields AS (
    SELECT topic, msg_offset, msg_time, message, f[4] AS field, score IS NOT NULL AS accepted FROM movie_messages
    UNION ALL SELECT topic, msg_offset, msg_time, message, f[3], role IS NOT NULL FROM role_messages
    UNION ALL SELECT topic, msg_offset, msg_time, message, f[2], director_id IS NOT NULL FROM director_messages
),

-- The warehouse after one load.
directors AS (
    SELECT id, name, year, gender FROM people WHERE source = 'raw_directors' AND gender = 'F' AND name IS NOT NULL
),
actors AS (
    SELECT id, name, year, gender FROM people WHERE source = 'raw_actors' AND gender = 'F' AND name IS NOT NULL
),
movies_genres AS (FROM genre_rows WHERE genre IS NOT NULL),
women_per_year AS (SELECT source, year, count(*) AS women FROM people WHERE gender = 'F' GROUP BY ALL),
female_count AS (
    SELECT year, d.women AS Count_Female_directors, a.women AS Count_Female_actors
    FROM women_per_year d JOIN women_per_year a USING (year)
    WHERE d.source = 'raw_directors' AND a.source = 'raw_actors'
),
movies AS (
    SELECT NULL::BIGINT AS "index", id, title, year, score, genre_id FROM movie_messages WHERE score IS NOT NULL
),
roles AS (SELECT id, actor_id, role FROM role_messages WHERE role IS NOT NULL),
movies_directors AS (SELECT id, director_id FROM director_messages WHERE director_id IS NOT NULL),
control_totals AS (
    SELECT table_name, count(content) AS row_count, count(DISTINCT content) AS distinct_rows,
           count(content) FILTER (id IS NULL) AS null_ids, coalesce(sum(id), 0)::BIGINT AS id_sum
    FROM (VALUES ('directors'), ('actors'), ('movies_genres'), ('female_count'),
                 ('movies'), ('roles'), ('movies_directors')) AS tables (table_name)
    LEFT JOIN (SELECT 'directors' AS table_name, id, to_json(t)::VARCHAR AS content FROM directors t
               UNION ALL SELECT 'actors', id, to_json(t)::VARCHAR FROM actors t
               UNION ALL SELECT 'movies_genres', id, to_json(t)::VARCHAR FROM movies_genres t
               UNION ALL SELECT 'female_count', 0, to_json(t)::VARCHAR FROM female_count t
               UNION ALL SELECT 'movies', id, to_json(t)::VARCHAR FROM movies t
               UNION ALL SELECT 'roles', id, to_json(t)::VARCHAR FROM roles t
               UNION ALL SELECT 'movies_directors', id, to_json(t)::VARCHAR FROM movies_directors t
    ) USING (table_name)
    GROUP BY ALL
),

-- The entities of the analyses.
films AS (
    SELECT id, msg_offset, title, year, score, genre_id
    FROM movie_messages WHERE id IS NOT NULL AND score BETWEEN 0 AND 10
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY id)
),
dated_films AS (SELECT *, year // 10 * 10 AS decade FROM films WHERE year > 0),
credits AS (SELECT DISTINCT id, actor_id FROM roles WHERE id IS NOT NULL AND actor_id IS NOT NULL),
directions AS (SELECT DISTINCT id, director_id FROM movies_directors WHERE id IS NOT NULL),
genres AS (SELECT DISTINCT id, genre FROM movies_genres WHERE id IS NOT NULL),
dated_genres AS (SELECT DISTINCT id, genre, year FROM movies_genres WHERE id IS NOT NULL AND year > 0),
female_actors AS (
    SELECT id AS actor_id, min(name) AS name
    FROM people WHERE source = 'raw_actors' AND gender = 'F' AND id IS NOT NULL GROUP BY id
),
female_directors AS (
    SELECT id AS director_id, min(name) AS name
    FROM people WHERE source = 'raw_directors' AND gender = 'F' AND id IS NOT NULL GROUP BY id
),
casts AS (
    SELECT id, count(*) AS cast_size, count(w.actor_id) AS female_cast
    FROM credits LEFT JOIN female_actors w USING (actor_id) GROUP BY id
),
crews AS (
    SELECT id, count(*) AS director_count, count(w.director_id) AS female_directors
    FROM directions LEFT JOIN female_directors w USING (director_id) GROUP BY id
)

SELECT source, outcome, count(*) AS row_count,
       count(*) FILTER (id IS NULL) AS null_ids, count(*) FILTER (year IS NULL) AS null_years
FROM (SELECT source, id, year,
             CASE WHEN gender IS NULL THEN 'no_gender'
                  WHEN gender <> 'F' THEN 'not_female'
                  WHEN name IS NULL THEN 'no_name'
                  ELSE 'loaded' END AS outcome
      FROM people WHERE source LIKE 'raw%'
      UNION ALL
      SELECT 'raw_movies_genres', id, year, CASE WHEN genre IS NULL THEN 'no_genre' ELSE 'loaded' END
      FROM genre_rows)
GROUP BY ALL

SELECT year,
       count(*) FILTER (source = 'raw_directors') AS counted_directors,
       count(name) FILTER (source = 'raw_directors') AS stored_directors,
       count(*) FILTER (source = 'raw_actors') AS counted_actors,
       count(name) FILTER (source = 'raw_actors') AS stored_actors,
       CASE WHEN year IS NULL THEN 'no_year'
            WHEN counted_directors = 0 THEN 'no_directors'
            WHEN counted_actors = 0 THEN 'no_actors'
            ELSE 'reported' END AS status
FROM people WHERE source LIKE 'raw%' AND gender = 'F' GROUP BY year

SELECT CASE source WHEN 'raw_actors' THEN 'actor' ELSE 'director' END AS occupation, year,
       count(*) FILTER (gender = 'F') AS female, count(*) FILTER (gender = 'M') AS male,
       count(*) - female - male AS other, female / nullif(female + male, 0) AS female_share
FROM people WHERE source LIKE 'raw%' AND year > 0 GROUP BY source, year

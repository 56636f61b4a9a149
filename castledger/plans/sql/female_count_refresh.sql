SELECT year, d AS Count_Female_directors, a AS Count_Female_actors,
       CASE WHEN old.year IS NULL THEN 'new'
            WHEN d = old.Count_Female_directors AND a = old.Count_Female_actors THEN 'same'
            ELSE 'changed' END AS status
FROM (SELECT year, count(*) FILTER (source LIKE '%directors') AS d, count(*) FILTER (source LIKE '%actors') AS a
      FROM people WHERE gender = 'F' AND year IS NOT NULL GROUP BY year)
LEFT JOIN female_count old USING (year)
WHERE d > 0 AND a > 0

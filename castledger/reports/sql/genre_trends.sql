SELECT year, genre, count(*) AS films,
       count(*) / (SELECT count(DISTINCT id) FROM dated_genres WHERE year = g.year) AS year_share,
       count(*) FILTER (female_directors > 0) AS female_directed
FROM dated_genres g LEFT JOIN crews USING (id) GROUP BY year, genre

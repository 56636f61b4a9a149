SELECT director_id, id, year, director_id IN (SELECT director_id FROM female_directors) AS female,
       count(*) OVER earlier AS prior_films, avg(score) OVER earlier AS prior_mean_score,
       year - max(year) OVER earlier AS years_waited
FROM dated_films JOIN directions USING (id)
WINDOW earlier AS (PARTITION BY director_id ORDER BY year RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)

WITH work AS (
    SELECT actor_id, year, score, year - lag(year) OVER by_year - 1 AS idle, year - dense_rank() OVER by_year AS run
    FROM dated_films JOIN credits USING (id)
    WINDOW by_year AS (PARTITION BY actor_id ORDER BY year)
)
SELECT actor_id, actor_id IN (SELECT actor_id FROM female_actors) AS female,
       count(*) AS films, avg(score) AS mean_score, min(year) AS first_year, max(year) AS last_year,
       greatest(max(idle), 0) AS longest_break, max(run_years) AS longest_run
FROM (SELECT *, count(DISTINCT year) OVER (PARTITION BY actor_id, run) AS run_years FROM work)
GROUP BY actor_id

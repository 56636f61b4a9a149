SELECT debut // 10 * 10 AS debut_decade, female, horizon, count(*) AS eligible,
       count(*) FILTER (debut + horizon <= last_year) AS retained, retained / eligible AS retention
FROM (SELECT actor_id IN (SELECT actor_id FROM female_actors) AS female, min(year) AS debut, max(year) AS last_year,
             unnest([1, 5, 10, 20])::BIGINT AS horizon
      FROM dated_films JOIN credits USING (id) GROUP BY actor_id)
WHERE debut + horizon <= (SELECT max(year) FROM dated_films)
GROUP BY debut_decade, female, horizon

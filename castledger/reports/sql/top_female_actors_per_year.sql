SELECT year, row_number() OVER (PARTITION BY year ORDER BY count(*) DESC, actor_id) AS place,
       actor_id, name, count(*) AS films
FROM dated_films JOIN credits USING (id) JOIN female_actors USING (actor_id)
GROUP BY year, actor_id, name QUALIFY place <= 10

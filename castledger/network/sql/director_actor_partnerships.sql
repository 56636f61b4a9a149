SELECT director_id, actor_id, count(*) AS shared_films,
       count(*) / directed AS director_share, count(*) / acted AS actor_share
FROM (SELECT *, count(*) OVER (PARTITION BY director_id) AS directed FROM directions)
JOIN (SELECT *, count(*) OVER (PARTITION BY actor_id) AS acted FROM credits) USING (id)
GROUP BY director_id, actor_id, directed, acted HAVING count(*) >= 3

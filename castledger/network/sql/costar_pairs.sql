WITH counted AS (SELECT *, count(*) OVER (PARTITION BY actor_id) AS total FROM credits)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS shared_films,
       count(*) / (a.total + b.total - count(*)) AS overlap
FROM counted a JOIN counted b USING (id)
WHERE a.actor_id < b.actor_id
GROUP BY a.actor_id, b.actor_id, a.total, b.total HAVING count(*) >= 3

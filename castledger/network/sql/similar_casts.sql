WITH sized AS (SELECT id, actor_id, cast_size FROM credits JOIN casts USING (id) WHERE cast_size >= 5)
SELECT a.id AS id_a, b.id AS id_b, count(*) AS shared_actors,
       count(*) / (a.cast_size + b.cast_size - count(*)) AS similarity
FROM sized a JOIN sized b USING (actor_id)
WHERE a.id < b.id
GROUP BY a.id, b.id, a.cast_size, b.cast_size HAVING similarity >= 0.6

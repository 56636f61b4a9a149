SELECT m.msg_offset AS movie_offset, d.msg_offset AS director_offset, id, title, score, director_id
FROM movie_messages m JOIN director_messages d USING (id)
WHERE score IS NOT NULL AND director_id IS NOT NULL
  AND d.msg_time BETWEEN m.msg_time - INTERVAL 15 MINUTE AND m.msg_time + INTERVAL 15 MINUTE

SELECT msg_offset, msg_time, id, actor_id
FROM role_messages r
WHERE id IS NOT NULL AND role IS NOT NULL
  AND NOT EXISTS (FROM movie_messages m
                  WHERE m.id = r.id
                    AND m.msg_time BETWEEN r.msg_time - INTERVAL 1 HOUR AND r.msg_time + INTERVAL 1 HOUR)

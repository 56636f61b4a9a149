SELECT topic, count(message) AS messages, count(DISTINCT message) AS originals,
       count(*) FILTER (nth_at_time > 1) AS retries, count(*) FILTER (nth_at_time = 1 AND nth_time > 1) AS replays
FROM (VALUES ('movies'), ('roles'), ('directors')) AS topics (topic)
LEFT JOIN (SELECT topic, message, row_number() OVER (PARTITION BY topic, message, msg_time) AS nth_at_time,
                  dense_rank() OVER (PARTITION BY topic, message ORDER BY msg_time) AS nth_time
           FROM messages) USING (topic)
GROUP BY topic

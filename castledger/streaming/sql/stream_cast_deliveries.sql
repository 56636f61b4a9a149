WITH marked AS (
    SELECT id, actor_id, msg_time,
           msg_time > lag(msg_time) OVER (PARTITION BY id ORDER BY msg_time) + INTERVAL 5 MINUTE AS opens
    FROM role_messages WHERE id IS NOT NULL AND role IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY msg_time) AS delivery FROM marked)
SELECT id, min(msg_time) AS first_time, max(msg_time) AS last_time, count(*) AS messages,
       count(DISTINCT actor_id) AS actors
FROM numbered GROUP BY id, delivery

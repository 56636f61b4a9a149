WITH counted AS (
    SELECT actor_id IN (SELECT actor_id FROM female_actors) AS female, role, count(*) AS times
    FROM (SELECT DISTINCT id, actor_id, folded(role) AS role FROM roles)
    WHERE id IS NOT NULL AND actor_id IS NOT NULL AND role <> ''
    GROUP BY female, role
)
SELECT female, row_number() OVER (PARTITION BY female ORDER BY times DESC, role) AS place, role, times,
       times / sum(times) OVER (PARTITION BY role) AS group_share
FROM counted QUALIFY place <= 50

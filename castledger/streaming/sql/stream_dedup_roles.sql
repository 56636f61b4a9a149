SELECT DISTINCT id, actor_id, stripped(role) AS role FROM roles WHERE id IS NOT NULL AND actor_id IS NOT NULL

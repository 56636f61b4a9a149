SELECT id, actor_id, string_split(regexp_replace(message, '\n$', ''), ';')[3] AS role
FROM role_messages WHERE NOT is_blank(f[3])

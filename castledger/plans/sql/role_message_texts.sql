SELECT msg_offset, f[1] AS id, f[2] AS actor_id, f[3] AS role FROM role_messages

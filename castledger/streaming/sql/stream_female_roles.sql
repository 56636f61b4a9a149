SELECT msg_offset, id, actor_id, name, role
FROM role_messages JOIN female_actors USING (actor_id)
WHERE role IS NOT NULL AND name IS NOT NULL

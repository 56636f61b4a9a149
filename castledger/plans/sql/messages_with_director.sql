SELECT msg_offset, id, director_id FROM director_messages WHERE director_id IS NOT NULL

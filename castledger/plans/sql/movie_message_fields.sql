SELECT msg_offset, (generate_subscripts(f, 1) - 1)::INT AS position, unnest(f) AS field FROM movie_messages

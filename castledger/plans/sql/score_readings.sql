SELECT msg_offset, f[4] AS text, score::FLOAT AS score FROM movie_messages

SELECT msg_offset, msg_time, message FROM movie_messages

SELECT topic, msg_offset, msg_time, msg_time::DATE AS msg_date, message FROM messages

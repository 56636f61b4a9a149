SELECT topic, msg_offset, msg_time,
       epoch_us(max(msg_time) OVER (PARTITION BY topic ORDER BY msg_offset)) - epoch_us(msg_time) AS late_micros
FROM messages QUALIFY late_micros > 15000000

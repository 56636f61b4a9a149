SELECT topic, time_bucket(INTERVAL 15 SECOND, msg_time) AS window_start, count(*) AS messages,
       sum(strlen(message))::BIGINT AS byte_count, count(*) FILTER (accepted) AS accepted
FROM required_fields GROUP BY topic, window_start

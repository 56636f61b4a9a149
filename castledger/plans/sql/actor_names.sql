SELECT first_name, last_name, nullif(first_name, '') || ' ' || nullif(last_name, '') AS name FROM raw_actors

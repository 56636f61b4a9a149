SELECT * REPLACE (lenient_int(id) AS id, lenient_int(year) AS year),
       nullif(first_name, '') || ' ' || nullif(last_name, '') AS name
FROM raw_actors

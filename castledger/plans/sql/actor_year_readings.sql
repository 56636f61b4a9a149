SELECT year AS text, (lenient_int(year))::INT AS year FROM raw_actors

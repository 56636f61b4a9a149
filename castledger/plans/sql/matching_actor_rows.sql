SELECT * FROM raw_actors WHERE gender = 'F'

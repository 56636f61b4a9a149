SELECT * FROM raw_directors WHERE gender = 'F'

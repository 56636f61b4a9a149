SELECT * FROM movies_directors

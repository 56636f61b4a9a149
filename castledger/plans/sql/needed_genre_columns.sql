SELECT id, genre, year FROM raw_movies_genres

SELECT genre, year, count(*) AS row_count FROM movies_genres GROUP BY ALL

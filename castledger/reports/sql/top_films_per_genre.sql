SELECT genre, decade, row_number() OVER (PARTITION BY genre, decade ORDER BY score DESC, id) AS place,
       id, title, year, score
FROM dated_films JOIN genres USING (id) QUALIFY place <= 10

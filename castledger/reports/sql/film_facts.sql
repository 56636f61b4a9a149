SELECT id, title, year, score, coalesce(names, []) AS genres,
       coalesce(cast_size, 0) AS cast_size, coalesce(female_cast, 0) AS female_cast,
       coalesce(director_count, 0) AS director_count, coalesce(female_directors, 0) AS female_directors
FROM films
LEFT JOIN (SELECT id, list(genre ORDER BY genre) AS names FROM genres GROUP BY id) USING (id)
LEFT JOIN casts USING (id)
LEFT JOIN crews USING (id)

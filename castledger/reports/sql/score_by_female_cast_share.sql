SELECT 10 * female_cast // cast_size AS band, count(*) AS films, avg(score) AS mean_score, avg(cast_size) AS mean_cast
FROM films JOIN casts USING (id) GROUP BY band

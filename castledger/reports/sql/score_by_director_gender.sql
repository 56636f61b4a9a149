SELECT decade,
       CASE WHEN director_count IS NULL THEN 'unknown'
            WHEN female_directors = director_count THEN 'female'
            WHEN female_directors = 0 THEN 'other'
            ELSE 'mixed' END AS directed_by,
       count(*) AS films, count(*) / sum(count(*)) OVER (PARTITION BY decade) AS decade_share,
       avg(score) AS mean_score, median(score) AS median_score
FROM dated_films LEFT JOIN crews USING (id)
GROUP BY decade, directed_by

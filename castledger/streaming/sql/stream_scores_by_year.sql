SELECT year, count(*) AS films, avg(score) AS mean_score, max(score) AS best_score FROM dated_films GROUP BY year

SELECT row_number() OVER (ORDER BY mean_score DESC, films DESC, director_id) AS place, *
FROM (SELECT director_id, name, count(*) AS films, avg(score) AS mean_score
      FROM films JOIN directions USING (id) JOIN female_directors USING (director_id)
      GROUP BY ALL HAVING count(*) >= 3)
QUALIFY place <= 100

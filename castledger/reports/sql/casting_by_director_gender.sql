SELECT decade, female_directors > 0 AS female_directed, count(*) AS films, sum(cast_size)::BIGINT AS credits,
       sum(female_cast)::BIGINT AS female_credits, female_credits / credits AS female_share
FROM dated_films JOIN casts USING (id) JOIN crews USING (id)
GROUP BY decade, female_directed

WITH taken AS (
    SELECT id, genre, decade, cast_size, female_cast FROM dated_films JOIN casts USING (id) JOIN genres USING (id)
)
SELECT genre, decade, count(*) AS films, sum(cast_size)::BIGINT AS credits,
       sum(female_cast)::BIGINT AS female_credits, female_credits / credits AS female_share
FROM (FROM taken
      UNION SELECT * REPLACE (NULL AS genre) FROM taken
      UNION SELECT * REPLACE (NULL AS decade) FROM taken
      UNION SELECT * REPLACE (NULL AS genre, NULL AS decade) FROM taken)
GROUP BY genre, decade

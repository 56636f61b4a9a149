FROM (SELECT msg_offset, id, array_to_string(f[2:-4], ';') AS title, lenient_int(f[-3]) AS year,
             lenient_score(f[-2]) AS score, lenient_int(f[-1]) AS genre_id, m.score AS plain_score
      FROM movie_messages m WHERE len(f) > 5)
WHERE year IS NOT NULL AND genre_id IS NOT NULL AND score BETWEEN 0 AND 10

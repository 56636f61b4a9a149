WITH marked AS (
    SELECT id, msg_offset, score, score IS DISTINCT FROM lag(score) OVER (PARTITION BY id ORDER BY msg_offset) AS opens
    FROM movie_messages WHERE id IS NOT NULL AND score BETWEEN 0 AND 10
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY id ORDER BY msg_offset) AS version_no FROM marked)
SELECT id, version_no, min(score) AS score, min(msg_offset) AS from_offset,
       lead(min(msg_offset)) OVER (PARTITION BY id ORDER BY version_no) AS to_offset, count(*) AS messages
FROM numbered GROUP BY id, version_no

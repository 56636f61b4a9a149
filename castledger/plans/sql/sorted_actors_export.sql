SELECT row_number() OVER (ORDER BY id NULLS FIRST, year NULLS FIRST, name) AS row_no, * FROM actors

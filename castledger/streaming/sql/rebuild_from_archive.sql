SELECT * FROM control_totals WHERE table_name IN ('movies', 'roles', 'movies_directors')

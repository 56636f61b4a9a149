SELECT id, name, year, gender FROM people WHERE source LIKE '%directors' AND gender = 'F' AND name IS NOT NULL

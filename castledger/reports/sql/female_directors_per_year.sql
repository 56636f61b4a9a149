SELECT year, women AS Count_Female_directors FROM women_per_year WHERE source = 'raw_directors' ORDER BY women DESC

SELECT year, women AS Count_Female_actors FROM women_per_year WHERE source = 'raw_actors' ORDER BY women DESC

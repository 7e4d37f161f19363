SELECT county_name, year, population, insecurity_rate, insecurity_count, meal_gap_millions
FROM insecurity

SELECT county_name, year, insecurity_count, meal_gap_millions FROM insecurity

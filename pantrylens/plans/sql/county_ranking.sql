SELECT county_name, insecurity_rate, insecurity_count, meal_gap_millions, insecurity_rank
FROM ranked_counties WHERE year = 2023

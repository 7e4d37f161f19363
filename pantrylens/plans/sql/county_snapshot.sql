SELECT county_name, total_pop, poverty_rate, median_income, snap_participation_rate,
       food_desert_score, grocery_stores_per_10k, insecurity_rate, child_insecurity_rate,
       meal_gap_millions
FROM census
LEFT JOIN food_access USING (county_name, year)
LEFT JOIN insecurity USING (county_name, year)
WHERE year = 2023

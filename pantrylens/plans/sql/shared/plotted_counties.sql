SELECT county_name, poverty_rate, insecurity_rate AS latest_insecurity_rate, meal_gap_millions
FROM census LEFT JOIN insecurity USING (county_name, year)
WHERE year = 2023

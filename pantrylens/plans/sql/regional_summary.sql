SELECT county_name, insecurity_rate, meal_gap_millions, poverty_rate, median_income,
       food_desert_score, coalesce(partners, 0) AS active_partners, meals AS total_partner_meals
FROM insecurity
JOIN census USING (county_name, year)
JOIN food_access USING (county_name, year)
LEFT JOIN county_supply USING (county_name)
WHERE year = 2023 AND county_name IN (SELECT county_name FROM focus_counties)

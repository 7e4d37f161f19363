SELECT county_name, total_pop, poverty_rate, median_income, snap_participation_rate,
       food_desert_score,
       (SELECT avg(unemployment_rate) FROM labor
        WHERE (labor.county_name, labor.year) = (census.county_name, census.year))
           AS latest_unemployment,
       insecurity_rate AS latest_insecurity_rate, child_insecurity_rate, meal_gap_millions
FROM census
LEFT JOIN food_access USING (county_name, year)
LEFT JOIN insecurity USING (county_name, year)
WHERE year = 2023

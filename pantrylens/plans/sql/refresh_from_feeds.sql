SELECT county_name, latest_unemployment, insecurity_rate AS latest_insecurity_rate,
       round(trunc(population * insecurity_rate / 100)::DECIMAL(28, 0) * 0.001095, 3)::DOUBLE
           AS meal_gap_millions,
       coalesce(organisations, 0) AS partner_count, coalesce(meals, 0)::BIGINT AS partner_meals,
       if(insecurity_rate IS NOT NULL AND row_number() OVER worst_first <= 20,
          row_number() OVER worst_first, NULL) AS top_position,
       if(top_position IS NULL, NULL, round(insecurity_rate::DECIMAL(28, 9), 1) || '%') AS bar_label
FROM census
LEFT JOIN merged_insecurity USING (county_name, year)
LEFT JOIN (SELECT county_name, year, avg(unemployment_rate) AS latest_unemployment
           FROM merged_labor GROUP BY ALL) USING (county_name, year)
LEFT JOIN (SELECT county AS county_name, count(*) AS organisations,
                  sum(annual_meals_delivered) AS meals
           FROM merged_partners GROUP BY county) USING (county_name)
WHERE year = 2023
WINDOW worst_first AS (ORDER BY insecurity_rate DESC NULLS LAST, county_name)

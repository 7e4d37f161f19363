SELECT county_name, insecurity_count * 1095 AS meals_needed,
       coalesce(partners, 0) AS partner_count, coalesce(meals, 0) AS partner_meals,
       1e2 * partner_meals / nullif(meals_needed, 0) AS coverage_pct,
       if(meals_needed < partner_meals, 0, meals_needed - partner_meals) AS unmet_meals,
       unmet_meals * cost_per_meal AS cost_to_close_usd
FROM insecurity LEFT JOIN county_supply USING (county_name)
WHERE year = 2023

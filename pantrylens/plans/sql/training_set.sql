SELECT zip_code, county, poverty_rate, unemployment_rate, food_desert_score,
       snap_participation_rate, median_income, total_pop, raw_risk_score AS risk_score
FROM scored_zips
WHERE raw_risk_score IS NOT NULL AND median_income IS NOT NULL AND total_pop IS NOT NULL

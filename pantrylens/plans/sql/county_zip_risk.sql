SELECT zip_code, county, raw_risk_score, poverty_rate, unemployment_rate, food_desert_score,
       snap_participation_rate, median_income
FROM scored_zips WHERE county = 'Quillmarsh'

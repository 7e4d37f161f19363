SELECT zip_code, county, raw_risk_score, poverty_rate, unemployment_rate, food_desert_score,
       risk_quartile, ['Critical', 'High', 'Moderate', 'Low'][risk_quartile] AS risk_label
FROM quartered_zips

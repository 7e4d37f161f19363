SELECT zip_code,
       round(raw_risk_score::DECIMAL(28, 9), 1) || '/100' AS score_text,
       round(county_avg::DECIMAL(28, 11), 1)::VARCHAR AS county_avg_text,
       ['-', '', '+'][sign(delta) + 2] || round(abs(delta)::DECIMAL(28, 11), 1) AS delta_text,
       round(poverty_rate::DECIMAL(28, 9), 1) || '%' AS poverty_text,
       round(unemployment_rate::DECIMAL(28, 9), 1) || '%' AS unemployment_text,
       round(food_desert_score::DECIMAL(28, 9), 1) || '/10' AS desert_text,
       round(snap_participation_rate::DECIMAL(28, 9), 1) || '%' AS snap_text
FROM compared_zips

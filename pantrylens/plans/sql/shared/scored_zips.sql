SELECT DISTINCT *,
       round(0.35 * poverty_rate::DECIMAL(28, 9)
             + 0.25 * unemployment_rate::DECIMAL(28, 9)
             + 0.25 * food_desert_score::DECIMAL(28, 9)
             + 0.15 * (100 - snap_participation_rate::DECIMAL(28, 9)), 2)::DOUBLE AS raw_risk_score
FROM zip_areas

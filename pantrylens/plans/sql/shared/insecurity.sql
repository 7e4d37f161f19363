SELECT DISTINCT *,
       trunc(population * insecurity_rate / 100)::BIGINT AS insecurity_count,
       round(insecurity_count::DECIMAL(28, 0) * 0.001095, 3)::DOUBLE AS meal_gap_millions
FROM county_insecurity

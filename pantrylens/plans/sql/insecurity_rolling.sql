SELECT county_name, year, insecurity_rate,
       round((avg(insecurity_rate) OVER last_five)::DECIMAL(28, 10), 3)::DOUBLE AS rolling_5yr_avg,
       min(insecurity_rate) OVER all_years AS historical_min,
       max(insecurity_rate) OVER all_years AS historical_max
FROM insecurity
WINDOW all_years AS (PARTITION BY county_name),
       last_five AS (all_years ORDER BY year ROWS 4 PRECEDING)

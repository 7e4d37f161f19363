SELECT count(*) AS counties_tracked, avg(latest_insecurity_rate) AS avg_insecurity_rate,
       max(latest_insecurity_rate) AS worst_insecurity_rate,
       coalesce(sum(meal_gap_millions::DECIMAL(28, 3)), 0)::DOUBLE AS total_meal_gap
FROM plotted_counties

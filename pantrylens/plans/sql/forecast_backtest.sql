SELECT year, trajectory, count(*) AS cases,
       avg(abs(forecast_1 - insecurity_rate)) AS mae,
       avg(abs(latest_rate - insecurity_rate)) AS naive_mae,
       CASE WHEN count(DISTINCT insecurity_rate) > 1
            THEN 1 - avg(pow(forecast_1 - insecurity_rate, 2)) / var_pop(insecurity_rate) END AS r2
FROM fitted_lines JOIN insecurity USING (county_name)
WHERE year = latest_year + 1 AND insecurity_rate IS NOT NULL
GROUP BY year, trajectory

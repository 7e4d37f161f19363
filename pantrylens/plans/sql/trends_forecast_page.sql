SELECT county_name, latest_year, round(latest_rate::DECIMAL(28, 9), 1) || '%' AS latest_rate_text,
       round(forecast_1, 1) || '%' AS forecast_1_text,
       round(forecast_2, 1) || '%' AS forecast_2_text, trajectory
FROM fitted_lines
WHERE is_last AND county_name IN (SELECT county_name FROM focus_counties)

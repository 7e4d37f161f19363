SELECT county_name, latest_year, latest_rate, slope::DOUBLE AS slope,
       forecast_1::DOUBLE AS forecast_1, forecast_2::DOUBLE AS forecast_2, trajectory
FROM fitted_lines WHERE is_last

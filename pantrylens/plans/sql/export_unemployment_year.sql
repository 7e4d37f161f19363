SELECT nullif(county_name, '') AS county_name, year, month, unemployment_rate, mom_change
FROM monthly_changes WHERE year = 2023

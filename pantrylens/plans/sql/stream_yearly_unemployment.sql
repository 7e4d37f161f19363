SELECT county_name, year, count(*) AS months, avg(unemployment_rate) AS avg_unemployment_rate,
       max(month) AS latest_month, max_by(unemployment_rate, month) AS latest_rate
FROM standing_releases GROUP BY county_name, year

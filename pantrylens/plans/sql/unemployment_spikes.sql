WITH means AS (
    SELECT county_name, year, month, unemployment_rate,
           avg(unemployment_rate) OVER (series ROWS 2 PRECEDING) AS rolling_3mo_avg,
           unemployment_rate - avg(unemployment_rate) OVER (series ROWS 11 PRECEDING) AS deviation
    FROM labor WHERE year BETWEEN 2019 AND 2021
    WINDOW series AS (PARTITION BY county_name ORDER BY year, month)
)
SELECT * EXCLUDE (deviation), if(abs(deviation) <= 1e-9, 0, deviation) AS deviation_from_12mo_avg
FROM means

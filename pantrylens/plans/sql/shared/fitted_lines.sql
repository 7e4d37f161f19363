-- For each usable year, the line through the county's usable years up to it.
SELECT county_name, year AS latest_year, insecurity_rate AS latest_rate,
       round(try_cast(regr_slope(insecurity_rate, year - 2000) OVER so_far AS DECIMAL(28, 10)), 6)
           AS slope,
       greatest(0, latest_rate::DECIMAL(28, 9) + slope) AS forecast_1,
       greatest(0, latest_rate::DECIMAL(28, 9) + 2 * slope) AS forecast_2,
       CASE WHEN slope > 0.3 THEN 'Worsening' WHEN slope < -0.3 THEN 'Improving' ELSE 'Stable' END
           AS trajectory,
       lead(year) OVER so_far IS NULL AS is_last
FROM yearly_changes
WHERE yoy_change IS NOT NULL
WINDOW so_far AS (PARTITION BY county_name ORDER BY year)
QUALIFY count(*) OVER so_far >= 3

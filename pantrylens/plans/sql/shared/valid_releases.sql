SELECT DISTINCT * FROM labor_releases
WHERE county_name IS NOT NULL AND year IS NOT NULL
  AND month BETWEEN 1 AND 12 AND unemployment_rate BETWEEN 0 AND 100

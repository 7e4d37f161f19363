SELECT *, year * 12 + month - 1 AS month_number
FROM labor WHERE month BETWEEN 1 AND 12 AND unemployment_rate IS NOT NULL

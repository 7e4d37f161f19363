WITH changes AS (
    SELECT county_name, early.insecurity_rate AS rate_2019, late.insecurity_rate AS rate_2023,
           rate_2023 - rate_2019 AS change
    FROM insecurity AS early JOIN insecurity AS late USING (county_name)
    WHERE early.year = 2019 AND late.year = 2023
)
SELECT * EXCLUDE (change), round(change::DECIMAL(28, 9), 2)::DOUBLE AS net_change,
       CASE WHEN change > 2 THEN 'Not Recovered' WHEN change > 0 THEN 'Partial Recovery'
            ELSE 'Full Recovery' END AS recovery_status
FROM changes

WITH readings AS (
    SELECT county_name, year, indicator, reading FROM (
        UNPIVOT (FROM census)
        ON poverty_rate, median_income, snap_participation_rate, unemployment_rate_annual
        INTO NAME indicator VALUE reading)
    UNION ALL
    SELECT county_name, year, indicator, reading FROM (
        UNPIVOT (FROM food_access)
        ON food_desert_score, grocery_stores_per_10k, low_income_low_access_pct
        INTO NAME indicator VALUE reading)
)
SELECT year, indicator, count(*) AS pairs,
       CASE WHEN count(DISTINCT reading) = 1 OR count(DISTINCT insecurity_rate) = 1 THEN NULL
            WHEN abs(corr(reading, insecurity_rate)) <= 1e-9 THEN 0
            ELSE corr(reading, insecurity_rate) END AS correlation
FROM readings JOIN insecurity USING (county_name, year)
WHERE insecurity_rate IS NOT NULL
GROUP BY year, indicator

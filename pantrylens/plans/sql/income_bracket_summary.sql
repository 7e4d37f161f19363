WITH brackets (income_bracket, at_least) AS (
    VALUES ('Low Income (<$40K)', '-inf'::DOUBLE), ('Lower-Middle ($40K-$55K)', 40000),
           ('Middle ($55K-$70K)', 55000), ('Upper-Middle ($70K+)', 70000)
)
SELECT income_bracket, count(*) AS county_count,
       round(avg(insecurity_rate)::DECIMAL(28, 10), 2)::DOUBLE AS avg_insecurity_rate,
       round(avg(poverty_rate)::DECIMAL(28, 10), 2)::DOUBLE AS avg_poverty_rate,
       sum(meal_gap_millions::DECIMAL(28, 3))::DOUBLE AS total_meal_gap
FROM census
JOIN insecurity USING (county_name, year)
ASOF JOIN brackets ON coalesce(median_income, 'inf'::DOUBLE) >= at_least
WHERE year = 2023
GROUP BY income_bracket

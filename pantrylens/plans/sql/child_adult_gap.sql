WITH gaps AS (SELECT *, child_insecurity_rate - insecurity_rate AS gap FROM insecurity)
SELECT county_name, year, insecurity_rate AS adult_insecurity_rate, child_insecurity_rate,
       round(gap::DECIMAL(28, 9), 2)::DOUBLE AS child_adult_gap,
       rank() OVER (ORDER BY gap DESC NULLS LAST) AS gap_rank
FROM gaps WHERE year = 2023

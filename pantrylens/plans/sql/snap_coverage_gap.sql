WITH gaps AS (
    SELECT *, poverty_rate - snap_participation_rate AS gap
    FROM census JOIN insecurity USING (county_name, year) WHERE year = 2023
)
SELECT county_name, poverty_rate, snap_participation_rate,
       round(gap::DECIMAL(28, 9), 2)::DOUBLE AS snap_gap, insecurity_rate,
       CASE WHEN gap > 10 THEN 'Critical Gap' WHEN gap > 5 THEN 'Moderate Gap'
            ELSE 'Adequate Coverage' END AS snap_coverage_status
FROM gaps

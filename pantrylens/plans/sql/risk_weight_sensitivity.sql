WITH shifts (shift) AS (VALUES (-0.05), (0.00), (0.05)),
ranks AS (
    SELECT county_name, [a.shift, b.shift, c.shift, d.shift] AS weighting,
           round((0.35 + a.shift) * poverty_rate::DECIMAL(28, 9)
                 + (0.25 + b.shift) * unemployment_rate_annual::DECIMAL(28, 9)
                 + (0.25 + c.shift) * food_desert_score::DECIMAL(28, 9)
                 + (0.15 + d.shift) * (100 - snap_participation_rate::DECIMAL(28, 9)), 6) AS score,
           rank() OVER (PARTITION BY weighting ORDER BY score DESC) AS place
    FROM census JOIN food_access USING (county_name, year) JOIN insecurity USING (county_name, year),
         shifts AS a, shifts AS b, shifts AS c, shifts AS d
    WHERE year = 2023 AND score IS NOT NULL
)
SELECT county_name, (max(score) FILTER (weighting = [0, 0, 0, 0]))::DOUBLE AS base_index,
       max(place) FILTER (weighting = [0, 0, 0, 0]) AS base_rank,
       min(place) AS best_rank, max(place) AS worst_rank,
       count(*) FILTER (place <= 20) AS times_in_top_twenty
FROM ranks GROUP BY county_name

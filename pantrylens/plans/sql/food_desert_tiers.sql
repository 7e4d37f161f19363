WITH thirds AS (
    SELECT *, ntile(3) OVER (
               PARTITION BY year ORDER BY food_desert_score DESC NULLS LAST, county_name
           ) AS desert_tier
    FROM food_access
)
SELECT county_name, food_desert_score, desert_tier,
       ['Severe Desert', 'Moderate', 'Good Access'][desert_tier] AS access_label,
       insecurity_rate, meal_gap_millions
FROM thirds JOIN insecurity USING (county_name, year)
WHERE year = 2023

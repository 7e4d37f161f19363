WITH measured AS (
    SELECT county_name, population AS residents, insecurity_count FROM insecurity
    WHERE year = 2023 AND population IS NOT NULL AND insecurity_rate IS NOT NULL
)
SELECT region_name, count(*) AS counties, count(residents) AS measured_counties,
       coalesce(sum(residents), 0)::BIGINT AS population,
       coalesce(sum(insecurity_count), 0)::BIGINT AS insecure_people,
       1e2 * insecure_people / nullif(population, 0) AS insecurity_rate,
       coalesce(sum(partners), 0)::BIGINT AS partner_count,
       coalesce(sum(meals), 0)::BIGINT AS partner_meals
FROM (SELECT DISTINCT * FROM focus_counties WHERE region_name IS NOT NULL)
LEFT JOIN measured USING (county_name)
LEFT JOIN county_supply USING (county_name)
GROUP BY region_name

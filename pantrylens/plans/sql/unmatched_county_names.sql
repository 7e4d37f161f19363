WITH used (table_name, county_name) AS (
    SELECT 'county_food_access', county_name FROM food_access
    UNION ALL SELECT 'county_labor', county_name FROM labor
    UNION ALL SELECT 'county_insecurity', county_name FROM insecurity
    UNION ALL SELECT 'zip_areas', county FROM scored_zips
    UNION ALL SELECT 'partners', county FROM partners
)
SELECT table_name, county_name, count(*) AS row_count,
       (SELECT census.county_name FROM census
        WHERE regexp_replace(lower(trim(census.county_name, ' ')), ' county$', '')
              = regexp_replace(lower(trim(used.county_name, ' ')), ' county$', '')
        GROUP BY census.county_name ORDER BY count(*) DESC, census.county_name LIMIT 1)
           AS suggested_name
FROM used
WHERE county_name IS NOT NULL AND county_name NOT IN (SELECT county_name FROM census)
GROUP BY table_name, county_name

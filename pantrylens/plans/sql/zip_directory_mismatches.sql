WITH listings AS (
    SELECT zip_code, list_distinct(list(county)) AS counties
    FROM directory_entries GROUP BY zip_code
)
SELECT zip_code,
       CASE WHEN listings.zip_code IS NULL THEN 'not_in_directory'
            WHEN areas.zip_code IS NULL THEN 'no_indicators'
            WHEN county IS NULL OR NOT list_contains(counties, county) THEN 'other_county'
            WHEN len(counties) > 1 THEN 'several_counties' END AS issue,
       county, coalesce(len(counties), 0) AS listed_counties
FROM scored_zips AS areas FULL JOIN listings USING (zip_code)
WHERE issue IS NOT NULL

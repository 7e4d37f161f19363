WITH marked AS (
    SELECT *, EXISTS (SELECT 1 FROM partners WHERE partners.county = placed_zips.county) AS served
    FROM placed_zips
), in_reach AS (
    SELECT origin.zip_code, target.zip_code AS nearest_zip, target.county AS nearest_county,
           round(2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(target.latitude - origin.latitude) / 2), 2)
               + cos(radians(origin.latitude)) * cos(radians(target.latitude))
                 * pow(sin(radians(target.longitude - origin.longitude) / 2), 2)))), 3)
               AS distance_km
    FROM marked AS origin
    JOIN marked AS target ON target.latitude BETWEEN origin.latitude - 0.1 AND origin.latitude + 0.1
    WHERE NOT origin.served AND target.served AND distance_km <= 10
    QUALIFY row_number() OVER (PARTITION BY origin.zip_code ORDER BY distance_km, nearest_zip) = 1
)
SELECT zip_code, county, nearest_zip, nearest_county, distance_km
FROM marked LEFT JOIN in_reach USING (zip_code)
WHERE NOT served

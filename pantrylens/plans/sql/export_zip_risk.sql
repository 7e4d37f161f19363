SELECT * REPLACE (nullif(zip_code, '') AS zip_code, nullif(county, '') AS county)
FROM quartered_zips

SELECT printf('%09d', entry.zip) AS zip_code, county, entry.latitude, entry.longitude
FROM (SELECT county, unnest(zips) AS entry FROM zip_directory)
WHERE entry.zip >= 0

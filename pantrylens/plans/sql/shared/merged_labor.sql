SELECT labor.*, NULL::BIGINT AS release_id, 'kept' AS origin
FROM labor ANTI JOIN standing_releases USING (county_name, year, month)
UNION ALL BY NAME
SELECT standing_releases.* EXCLUDE (released_at, received_at),
       if(labor.county_name IS NULL, 'inserted', 'updated') AS origin
FROM standing_releases LEFT JOIN labor USING (county_name, year, month)

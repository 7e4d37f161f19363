SELECT * FROM valid_releases
QUALIFY row_number() OVER (
    PARTITION BY county_name, year, month ORDER BY released_at DESC, release_id DESC) = 1

SELECT * REPLACE (nullif(county_name, '') AS county_name) FROM county_profiles

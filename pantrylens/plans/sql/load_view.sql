SELECT * FROM county_profiles

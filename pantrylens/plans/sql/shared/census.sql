SELECT DISTINCT * FROM county_census

SELECT DISTINCT * FROM county_labor

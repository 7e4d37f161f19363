SELECT * FROM monthly_changes WHERE county_name IN (SELECT county_name FROM focus_counties)

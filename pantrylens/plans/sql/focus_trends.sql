SELECT * FROM yearly_changes WHERE county_name IN (SELECT county_name FROM focus_counties)

SELECT * FROM plotted_counties

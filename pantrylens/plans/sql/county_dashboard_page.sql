SELECT plotted_counties.*, top_position, severity
FROM plotted_counties LEFT JOIN worst_counties USING (county_name)

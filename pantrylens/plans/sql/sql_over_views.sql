SELECT county_name, yearly_changes.insecurity_rate, insecurity_rank, yoy_change, latest_unemployment
FROM yearly_changes
JOIN ranked_counties USING (county_name, year)
LEFT JOIN county_profiles USING (county_name)
WHERE year = 2023 AND yoy_change > 0

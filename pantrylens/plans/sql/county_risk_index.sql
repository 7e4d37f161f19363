SELECT county_name, county_index AS weighted_risk_index, insecurity_rate,
       rank() OVER (ORDER BY unrounded DESC NULLS LAST) AS risk_rank
FROM county_indexes JOIN insecurity USING (county_name, year)
WHERE year = 2023

SELECT county_name, year, county_index,
       CASE WHEN county_index >= 70 THEN 'Critical'
            WHEN county_index >= 50 THEN 'High'
            WHEN county_index >= 30 THEN 'Moderate'
            ELSE 'Low' END AS risk_band
FROM county_indexes

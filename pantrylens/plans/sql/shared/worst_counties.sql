SELECT row_number() OVER (ORDER BY latest_insecurity_rate DESC, county_name) AS top_position,
       county_name, latest_insecurity_rate,
       CASE WHEN latest_insecurity_rate > 20 THEN 'high'
            WHEN latest_insecurity_rate > 16 THEN 'elevated'
            ELSE 'normal' END AS severity
FROM plotted_counties
WHERE latest_insecurity_rate IS NOT NULL
QUALIFY top_position <= 20

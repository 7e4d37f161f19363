WITH merged AS (
    SELECT * FROM (
        SELECT DISTINCT * FROM county_insecurity
        UNION ALL BY NAME
        SELECT * EXCLUDE (status) FROM parsed_lines WHERE status = 'ok')
    QUALIFY row_number() OVER (PARTITION BY county_name, year ORDER BY line_id DESC NULLS LAST) = 1
)
SELECT * EXCLUDE (line_id),
       round((insecurity_rate - lag(insecurity_rate) OVER series)::DECIMAL(28, 9), 2)::DOUBLE
           AS yoy_change,
       line_id
FROM merged
WINDOW series AS (PARTITION BY county_name ORDER BY year)

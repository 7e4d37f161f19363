WITH records (table_name, record) AS (
    SELECT 'county_census', to_json(t) FROM county_census AS t
    UNION ALL SELECT 'county_food_access', to_json(t) FROM county_food_access AS t
    UNION ALL SELECT 'county_labor', to_json(t) FROM county_labor AS t
    UNION ALL SELECT 'county_insecurity', to_json(t) FROM county_insecurity AS t
    UNION ALL SELECT 'zip_areas', to_json(t) FROM zip_areas AS t
    UNION ALL SELECT 'partners', to_json(t) FROM partners AS t
), cells AS (
    SELECT table_name, column_name, record, json_extract_string(record, column_name) AS text,
           if(data_type = 'VARCHAR', NULL, try_cast(text AS DOUBLE)) AS number
    FROM information_schema.columns LEFT JOIN records USING (table_name)
    WHERE table_name IN ('county_census', 'county_food_access', 'county_labor', 'county_insecurity',
                         'zip_areas', 'partners')
)
SELECT table_name, column_name, count(record) AS row_count,
       count(record) - count(DISTINCT record) AS repeated_rows,
       count(record) - count(text) AS null_count,
       count(*) FILTER (CASE
           WHEN column_name = 'zip_code' THEN NOT regexp_full_match(text, '[0-9]{9}')
           WHEN regexp_matches(column_name, '_(rate|pct|rate_annual)$')
               THEN number NOT BETWEEN 0 AND 100
           WHEN column_name = 'food_desert_score' THEN number NOT BETWEEN 1 AND 10
           WHEN column_name = 'geographic_reach_score' THEN number NOT BETWEEN 0 AND 1
           WHEN column_name = 'month' THEN number NOT BETWEEN 1 AND 12
           WHEN column_name = 'latitude' THEN abs(number) > 90
           WHEN column_name = 'longitude' THEN abs(number) > 180
           ELSE number < 0 END) AS out_of_range
FROM cells GROUP BY table_name, column_name

WITH split AS (
    SELECT line_id, raw_line,
           regexp_full_match(raw_line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){6}') AS seven,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM insecurity_lines
), typed AS (
    SELECT *, [nullif(f, 'NaN') FOR f IN fields[2:7]] AS numbers,
           len([f FOR f IN numbers[1:2] IF NOT regexp_full_match(f, '-?[0-9]{1,18}')])
           + len([f FOR f IN numbers[3:6] IF NOT regexp_full_match(f, '-?[0-9]{1,18}(\.[0-9]+)?')])
               AS unreadable,
           {county_name: fields[1], year: try_cast(numbers[1] AS BIGINT),
            population: try_cast(numbers[2] AS BIGINT),
            insecurity_rate: try_cast(numbers[3] AS DOUBLE),
            child_insecurity_rate: try_cast(numbers[4] AS DOUBLE),
            cost_per_meal: try_cast(numbers[5] AS DOUBLE),
            snap_coverage_gap_pct: try_cast(numbers[6] AS DOUBLE)} AS parsed
    FROM split
), judged AS (
    SELECT line_id,
           CASE WHEN coalesce(raw_line, '') = '' OR starts_with(raw_line, 'county_name,')
                    THEN 'skipped'
                WHEN NOT seven OR unreadable > 0 THEN 'malformed'
                WHEN parsed.county_name IS NULL OR parsed.year IS NULL
                    OR parsed.insecurity_rate NOT BETWEEN 0 AND 100 THEN 'invalid'
                ELSE 'ok' END AS status,
           if(status = 'ok', parsed, NULL) AS accepted
    FROM typed
)
SELECT line_id, status, accepted.* FROM judged

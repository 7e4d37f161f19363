SELECT county_name, unemployment_rate_annual, insecurity_rate,
       round((unemployment_rate_annual / nullif(insecurity_rate, 0))::DECIMAL(28, 11), 3)::DOUBLE
           AS ue_to_insecurity_ratio
FROM census JOIN insecurity USING (county_name, year)
WHERE year = 2023

SELECT county_name, year, total_pop, insecurity_rate,
       trunc(total_pop * insecurity_rate / 100)::BIGINT AS insecurity_count
FROM census JOIN insecurity USING (county_name, year)

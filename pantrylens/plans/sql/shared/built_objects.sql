SELECT 'table' AS kind, 'county_census' AS name, count(*) AS row_count FROM census
UNION ALL SELECT 'table', 'county_food_access', count(*) FROM food_access
UNION ALL SELECT 'table', 'county_labor', count(*) FROM labor
UNION ALL SELECT 'table', 'county_insecurity', count(*) FROM insecurity
UNION ALL SELECT 'table', 'zip_areas', count(*) FROM scored_zips
UNION ALL SELECT 'table', 'partners', count(*) FROM partners
UNION ALL SELECT 'view', 'v_insecurity_trends', count(*) FROM insecurity
UNION ALL SELECT 'view', 'v_partner_efficiency', count(*) FROM partners
UNION ALL SELECT 'view', 'v_zip_risk', count(*) FROM scored_zips
UNION ALL SELECT 'view', 'v_county_profile', count(*) FROM census WHERE year = 2023
UNION ALL SELECT 'view', 'v_unemployment_trends', count(*) FROM labor
UNION ALL SELECT 'view', 'v_insecurity_ranking', count(*) FROM insecurity WHERE year = 2023
UNION ALL SELECT 'extract', 'county_profile', count(*) FROM census WHERE year = 2023
UNION ALL SELECT 'extract', 'partner_efficiency', count(*) FROM partners
UNION ALL SELECT 'extract', 'zip_risk', count(*) FROM scored_zips
UNION ALL SELECT 'extract', 'insecurity_trends', count(*) FROM insecurity
UNION ALL SELECT 'extract', 'unemployment_2023', count(*) FROM labor WHERE year = 2023

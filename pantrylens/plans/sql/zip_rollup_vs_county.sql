WITH rolled_up AS (
    SELECT county AS county_name, count(*) AS scored_zips, sum(total_pop)::BIGINT AS zip_population,
           weighted_avg(raw_risk_score, total_pop) AS weighted_zip_risk
    FROM scored_zips
    WHERE county IS NOT NULL AND raw_risk_score IS NOT NULL AND total_pop > 0
    GROUP BY county
)
SELECT rolled_up.*, county_index,
       if(abs(weighted_zip_risk - county_index) <= 1e-9, 0, weighted_zip_risk - county_index)
           AS risk_difference
FROM rolled_up LEFT JOIN (SELECT * FROM county_indexes WHERE year = 2023) USING (county_name)

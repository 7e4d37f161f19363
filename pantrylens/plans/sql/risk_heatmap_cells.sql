SELECT floor(latitude * 20)::BIGINT AS cell_row, floor(longitude * 20)::BIGINT AS cell_col,
       count(*) AS zip_count, coalesce(sum(total_pop), 0)::BIGINT AS population,
       avg(raw_risk_score) AS avg_risk_score, max(raw_risk_score) AS max_risk_score,
       first(zip_code ORDER BY raw_risk_score DESC, zip_code) AS riskiest_zip
FROM placed_zips WHERE raw_risk_score IS NOT NULL
GROUP BY ALL

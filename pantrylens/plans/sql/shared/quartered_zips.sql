SELECT *, ntile(4) OVER (ORDER BY raw_risk_score DESC NULLS LAST, zip_code) AS risk_quartile
FROM scored_zips

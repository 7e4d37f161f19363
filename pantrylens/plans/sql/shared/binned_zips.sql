SELECT zip_code, raw_risk_score,
       CASE WHEN raw_risk_score <= 0 THEN NULL
            WHEN raw_risk_score <= 30 THEN 'Low'
            WHEN raw_risk_score <= 50 THEN 'Moderate'
            WHEN raw_risk_score <= 70 THEN 'High'
            WHEN raw_risk_score <= 100 THEN 'Critical' END AS risk_label
FROM scored_zips

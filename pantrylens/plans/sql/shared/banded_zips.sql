SELECT *,
       CASE WHEN raw_risk_score >= 70 THEN 'Critical'
            WHEN raw_risk_score >= 50 THEN 'High'
            WHEN raw_risk_score >= 30 THEN 'Moderate'
            ELSE 'Low' END AS risk_band
FROM scored_zips

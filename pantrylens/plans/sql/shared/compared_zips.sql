SELECT z.*, county_avg,
       if(abs(raw_risk_score - county_avg) <= 1e-9, 0, raw_risk_score - county_avg) AS delta
FROM banded_zips AS z
LEFT JOIN (SELECT county, avg(raw_risk_score::DECIMAL(28, 2)) AS county_avg
           FROM scored_zips GROUP BY county) USING (county)

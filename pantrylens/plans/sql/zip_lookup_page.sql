SELECT zip_code, county, raw_risk_score, risk_band, county_avg, delta,
       ids[1] AS first_partner_id, ids[2] AS second_partner_id, ids[3] AS third_partner_id
FROM compared_zips
LEFT JOIN (SELECT county, list(partner_id ORDER BY partner_position) AS ids
           FROM county_leaders GROUP BY county) USING (county)

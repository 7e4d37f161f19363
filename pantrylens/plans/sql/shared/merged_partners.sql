SELECT * EXCLUDE (year_established, volunteers, meals_per_dollar), NULL::BIGINT AS report_id
FROM rated_partners ANTI JOIN latest_reports USING (partner_id)
UNION ALL BY NAME
SELECT latest_reports.* EXCLUDE (reported_at, is_closed, meals_per_dollar), org_type
FROM latest_reports LEFT JOIN partners USING (partner_id)
WHERE is_closed IS NOT TRUE

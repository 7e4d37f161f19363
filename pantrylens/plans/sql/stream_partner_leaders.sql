SELECT county, row_number() OVER best_first AS partner_position, partner_id, partner_name,
       report_id, composite_efficiency_score
FROM latest_reports WHERE county IS NOT NULL AND is_closed IS NOT TRUE
WINDOW best_first AS (
    PARTITION BY county ORDER BY composite_efficiency_score DESC NULLS LAST, partner_id)
QUALIFY partner_position <= 3

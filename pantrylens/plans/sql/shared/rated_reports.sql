SELECT DISTINCT * EXCLUDE (kind, id)
FROM partner_reports JOIN rated_figures ON kind = 'report' AND id = report_id

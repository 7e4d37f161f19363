SELECT * FROM rated_reports
QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY reported_at DESC, report_id DESC) = 1

WITH counted AS (
    SELECT partner_id, reported_at, if(is_closed, 'Closed', efficiency_tier) AS standing
    FROM rated_reports
    QUALIFY report_id = max(report_id) OVER (PARTITION BY partner_id, reported_at)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY partner_id ORDER BY reported_at)
              - row_number() OVER (PARTITION BY partner_id, standing ORDER BY reported_at) AS run
    FROM counted
)
SELECT partner_id, min(reported_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY partner_id ORDER BY valid_from) AS valid_to,
       standing, count(*) AS reports
FROM numbered GROUP BY partner_id, standing, run
